"""Text operators against plain Python on small rows; all secrets and personal data are made up for the tests."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest

from retailflow.llm import html_text, language_model, mixing, personal_data, pieces, quality, secrets, simhash, token_files, vector_neighbours

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " \n\t", "é😀 ▁ x\x00", "Word, word. " * 400, "a" * 3000, "one two three one two three\none two\none two"]


def docs_of(spark, texts):
    rows = [(i, t, "s" if i % 2 else None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, source string, spans string")


def test_secrets_equal_plain_search_and_checksums_count():
    body = "a1B2c3D4e5" * 3
    good = f"ghp_{body}{secrets.token_checksum(body)}"
    text = f"é API_KEY = 'abcdef123' token:x AKIA{'Q7' * 9} {'0f' * 20} {good} ghp_{body}000000 secrettoken=abcdef"
    kinds = {"assign": lambda m: len(m[1]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    plain = [(k, m.start(), m.end()) for k, ok in kinds.items() for m in secrets.RULES[k][0].finditer(text) if ok(m)]
    found = secrets.find_secrets(text)
    assert sorted(s for s in found if s[0] in kinds) == sorted(plain)
    assert [text[a:b] for k, a, b in found if k == "github"] == [good]
    assert "0f0f" not in secrets.mask_secrets(text) and secrets.mask_secrets("clean") == "clean" and secrets.mask_secrets(None) is None


def test_personal_data_spans(spark):
    text = "é a.b@c.org, 10.0.0.256 10.0.0.25 card 4111 1111 1111 1111 or 4111 1111 1111 1112; tel +1 (319) 555-0132"
    rows = personal_data.find_personal_data(docs_of(spark, [*ODD, text])).collect()
    assert len(rows) == len(ODD) + 2
    found = {r.doc_id: r.found for r in rows}
    base = [(s.kind, text[s.start : s.end]) for s in found[len(ODD)] if s.kind in personal_data.BASE_KINDS]
    assert base == [("email", "a.b@c.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (319) 555-0132")]
    assert found[0] == found[1] == []


def test_vote_patterns_that_agree_with_certain_kinds_are_likely():
    likely = personal_data.pattern_likelihoods([("email", (1, 1, 1), 90), ("email", (1, 0, 1), 10), ("name", (1, 1, 1), 20), ("name", (0, 0, 0), 200)])
    assert likely["name", (1, 1, 1)] > 0.5 > likely["name", (0, 0, 0)]


def test_quality_statistics_and_host_verdicts(spark):
    assert quality.text_statistics(ODD[-1]) == (10, 34, 0, 1, 8)
    assert quality.text_statistics(None) == (0,) * 5
    good = " ".join(f"w{i}" for i in range(80))
    rows = [(i, good if i % 10 else "short", "fine", 1) for i in range(50)] + [(100 + i, good if i == 0 else "junk", "bad", 1) for i in range(50)]
    kept = {r.doc_id: r.kept for r in quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string, kept int")).collect()}
    assert kept[1] and not kept[0] and not kept[100]
    assert quality.judge_documents(docs_of(spark, ODD).limit(0)).count() == 0


def test_fingerprints_that_are_close_always_meet():
    rng, keys = np.random.default_rng(1), simhash.chain_keys(4)
    for _ in range(500):
        a = b = int(rng.integers(0, 2**63))
        for bit in rng.choice(64, rng.integers(1, 5), replace=False):
            b ^= 1 << int(bit)
        pair = np.array(sorted((a, b)), np.uint64)
        assert any(a & mask == b & mask and simhash.links_within(pair, start, 4) for start, mask in keys)


def test_near_duplicate_texts_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    texts = [*ODD]
    for _ in range(12):
        words = [f"w{rng.integers(500)}" for _ in range(300)]
        texts += [" ".join(words), " ".join([*words[:-1], "end"]), " ".join(words).upper()]
    prints = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs_of(spark, texts)).collect()}
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}


def test_page_text_without_what_surrounds_it(spark):
    page = (
        "<html><head><title>x</title></head><body><nav><a href=/>Menu</a></nav><div class='cookie-notice'>Ok?</div>"
        "<div class=story><h1>T &amp; {0}</h1><p>One <b>two<br>three {0}<p>Last &lt; {0}<script>var a='</p>'</script></div>"
        "<div class=comments>Nice!</div><footer>&copy; us</footer>"
    )
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(6)] + [(7, None, None), (8, "http://h.example/8", ""), (9, "x", "plain")]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"T & {i}\n\nOne two three {i}\n\nLast < {i}" for i in range(6)} | {7: "", 8: "", 9: "plain"}


@pytest.mark.parametrize("tag, name", [("body", "single no-sidebar"), ("main", "with-sidebar"), ("article", "post has-comments"), ("div", "layout with-sidebar")])
def test_layout_classes_do_not_drop_the_article(tag, name):
    page = f"<{tag} class='{name}'><h1>Title</h1><p>{'Long text. ' * 9}</p><div class=sidebar>Other</div></{tag}>"
    assert html_text.blocks(html_text.parse_page(page))[1] == ["Title", ("Long text. " * 9).strip()]


def test_every_template_of_a_host_keeps_its_own_slots(spark):
    first = "<body><div class=story><p>Read on paper</p><p>Story {0}</p></div></body>"
    other = "<body><div>Short {0}</div><section><article><p>Read on paper</p><p>Article {0}</p></article></section></body>"
    rows = [(i, f"http://h.example/{i}", (other if i % 2 else first).format(i)) for i in range(12)] + [(12, "http://h.example/c", first.format(0))]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Short {i}\n\nArticle {i}" if i % 2 else f"Story {i}" for i in range(12)} | {12: "Story 0"}


def test_title_and_introduction_stay_beside_a_long_body():
    page = f"<div><h1>Title</h1><p>Intro</p><div><p>{'Long body. ' * 99}</p></div></div>"
    assert html_text.main_text(page) == f"Title\n\nIntro\n\n{('Long body. ' * 99).strip()}"


def test_token_files_hold_the_tokenizer_s_ids_in_order(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    texts = [*ODD, "It's <|ENDOFTEXT|> <|endoftext|>, É. 3.5, x"]
    docs = docs_of(spark, texts).dropDuplicates(["doc_id"])
    token_files.write_token_files(docs, path, str(tmp_path / "t"))
    rows = token_files.token_index(token_files.read_token_files(spark, str(tmp_path / "t"))).collect()
    start, tokenizer = 0, Tokenizer.from_file(path)
    for row, text in zip(sorted(rows), texts, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_language_model_counts_and_learns(spark):
    rng = np.random.default_rng(3)
    texts = [*ODD, *(" ".join(["red", "green", "blue"] * int(rng.integers(5, 30))) for _ in range(60))]
    docs = docs_of(spark, texts).dropDuplicates(["doc_id"])
    rows = {r.doc_id: r for r in language_model.score_documents(docs, docs["doc_id"] % 7 == 2).collect()}
    words = [[*(t or "").encode().lower().split(), b""] for t in texts]
    counts = Counter(w for i, t in enumerate(words) if i % 7 != 2 for w in t)
    size = sum(counts.values()) + len(counts) + 1
    for i, text in enumerate(words):
        assert rows[i].base_score == pytest.approx(sum(np.log10((counts[w] + 1) / size) for w in text))
        assert (rows[i].n_tokens, rows[i].n_known) == (len(text), sum(counts[w] > 0 for w in text))
    assert sum(r.score for r in rows.values() if r.held_out) > sum(r.base_score for r in rows.values() if r.held_out)


def test_unseen_documents_score_higher_than_under_word_counts(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    scored = language_model.score_documents(docs, docs["doc_id"] % 7 == 2).filter("held_out").toPandas()
    assert scored["score"].sum() > 0.97 * scored["base_score"].sum()
    assert (scored["score"] > scored["base_score"]).mean() > 0.9


def test_network_learns_from_every_word_and_carries_its_state():
    network = language_model.Network.start(np.ones(6), hidden=5)
    texts = [np.array([0, 1, 2, 3] * 5 + [5]), np.array([4, 5]), np.array([1, 0, 5])]

    def loss():
        return -language_model.class_score(texts, network).sum() * np.log(10) / sum(map(len, texts))

    lane = np.concatenate(texts)[None]
    _, gradients = network._gradients(np.zeros((1, 5), np.float32), np.array([5]), lane)
    for name, weights in network.weights.items():
        network.weights[name] = weights = weights.astype(np.float64)
        for place in list(np.ndindex(weights.shape))[::7]:
            weights[place] += 1e-4
            above = loss()
            weights[place] -= 2e-4
            slope = (above - loss()) / 2e-4
            weights[place] += 1e-4
            assert gradients[name][place] == pytest.approx(slope, abs=1e-4)
    seen, inner = [], network._gradients
    network._gradients = lambda state, before, part: seen.append((state.copy(), part)) or inner(state, before, part)
    long = np.append(np.arange(1000) % 5, 5)
    network.learn([long, *texts])
    assert sum(int((part >= 0).sum()) for _, part in seen) == len(long) + sum(map(len, texts))
    assert all(state[0].any() for state, _ in seen[1:])


def test_neighbours_are_counted_in_all_texts(spark):
    texts = [*["one two three one"] * 20_100, "four five", "", "five x four"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    number = {w: i for i, w in enumerate([b"one", b"two", b"three", b"four", b"five"])}
    near = language_model.neighbour_counts(language_model.numbered_words(docs, number), 5)
    assert near[3].tolist() == [0, 0, 0, 0, 2] and near[4].tolist() == [0, 0, 0, 2, 0]
    assert near[0].tolist() == [2 * 20_100, 2 * 20_100, 2 * 20_100, 0, 0]


def test_sources_stay_within_a_block_of_their_share(spark):
    rows = [(i, "a" if i % 2 else "b" if i % 3 else None, "p") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, position string")
    mixed = mixing.interleave_sources(docs, {"a": 3.0, "b": 1.0}, block_rows=5, round_blocks=50).collect()
    assert sorted(r.doc.doc_id for r in mixed) == list(range(900)) and len({r.position for r in mixed}) == 900
    slots = dict(sorted({r.position // 5: r.source for r in mixed}.items()))
    served = Counter()
    for n, source in enumerate(list(slots.values())[:100], 1):  # shares 30, 10 and 10 of each 50 blocks
        served[source] += 1
        assert all(abs(served[s] - n * w) < 1 for s, w in (("a", 0.6), ("b", 0.2), (None, 0.2)))


def test_small_sources_are_mixed_by_weight_until_they_run_out(spark):
    docs = spark.createDataFrame([(i, "a" if i % 2 else "b") for i in range(1000)], "doc_id long, source string")
    mixed = mixing.interleave_sources(docs, {"a": 9.0, "b": 1.0}, block_rows=5).collect()
    slots = dict(sorted({r.position // 5: r.source for r in mixed}.items()))
    assert list(slots) == list(range(200)) and len({r.position for r in mixed}) == 1000
    served = Counter()
    for n, source in enumerate(slots.values(), 1):  # 100 blocks each: "a" is used up after 100 / 0.9 slots
        served[source] += 1
        assert abs(served["a"] - min(0.9 * n, 100)) < 1


def test_no_source_drifts_from_its_share():
    blocks, weights = [3000, 40, 700, 1, 700, 5000], [3.3, 0.7, 2**0.5, 5.0, 1.0, 0.1]
    slots = mixing.served_slots(blocks, weights)
    assert sorted(s for taken in slots for s in taken) == list(range(sum(blocks))) and [len(s) for s in slots] == blocks
    ideal = np.zeros(len(blocks))
    for slot in range(sum(blocks)):
        left = 1.0
        while left > 1e-9:  # share the slot out; a source that runs out within it leaves the rest to the others
            rates = np.where(ideal < np.array(blocks) - 1e-9, weights, 0)
            rates /= rates.sum()
            step = min(left, *((b - x) / r for b, x, r in zip(blocks, ideal, rates) if r))
            ideal, left = ideal + rates * step, left - step
        assert all(abs(np.searchsorted(taken, slot, side="right") - x) < 1 + 1e-5 for taken, x in zip(slots, ideal))


def test_sampled_pieces_decode_and_repeat(spark):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    docs = docs_of(spark, ODD)
    first = {r.doc_id: r.pieces for r in pieces.sample_pieces(docs, path).collect()}
    again = pieces.sample_pieces(docs.repartition(5), path).collect()
    assert all(r.pieces == first[r.doc_id] and r.restored in (True, None) for r in again)
    model = pieces.vocabulary(path, sharpness=0.3)
    cuts = Counter(tuple(model.sample(["word"], np.array([k]))[0]) for k in range(3000))
    weights = {cut: np.exp(sum(float(model.weight[p]) for p in cut)) for cut in cuts}
    total = sum(weights.values())
    assert len(cuts) > 3 and all(abs(n / 3000 - weights[cut] / total) < 0.05 for cut, n in cuts.items())


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((40, 16))
    vectors = np.concatenate([base, base[:20] + rng.standard_normal((20, 16)) * 0.1, base[:10]]).tolist()
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(i, v, i % 2, 0) for i, v in enumerate([*vectors, *odd])] + [(900, vectors[0], None, 0)]
    got = {r.vec_id: r for r in vector_neighbours.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, n int")).collect()}
    unit = vector_neighbours.unit(np.array(vectors))
    linked = (unit @ unit.T >= 0.98) & (np.arange(70)[:, None] % 2 == np.arange(70) % 2)
    group = np.arange(70)
    for _ in range(70):
        group = np.where(linked, group, 99).min(1)
    assert [(got[i].n_links, got[i].component_id) for i in range(70)] == list(zip((linked.sum(1) - 1).tolist(), group.tolist()))
    assert all(got[i].n_links == 0 and got[i].kept for i in (*range(70, 76), 900))
