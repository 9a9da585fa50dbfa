"""Web pages whose attributes only look like hidden parts, and patterns on very long texts; all made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from retailflow.llm import html_text, personal_data

ARTICLE = "<p>The article itself.</p>"


@pytest.mark.parametrize(
    "page",
    [
        f'<article title="a hidden gem">{ARTICLE}</article>',
        f'<div class="prose is hidden md:block">{ARTICLE}</div>',
        f'<div data-style="display: none">{ARTICLE}</div>',
        f'<div><a title="The hidden truth">The article itself.</a></div><p hidden>secret</p><p style="color:red; display : none">gone</p><p HIDDEN=until-found>x</p>',
        f'<article>{ARTICLE}</article><div class="comments">{"<p>Great, thanks a lot!</p>" * 50}</div>',
        f'<div class="has-comments"><h1>The article itself.</h1><div id="comments">{"<p>First!</p>" * 50}</div></div>',
    ],
)
def test_only_what_is_hidden_or_written_by_readers_goes(page):
    assert html_text.main_text(f"<html><body>{page}</body></html>") == "The article itself."


def test_an_article_keeps_its_own_header():
    page = '<header>Site</header><article><header class="entry header"><h1>Title</h1></header><p>Text</p></article>'
    assert html_text.main_text(page) == "Title\n\nText"


def test_a_notice_missing_on_one_page_is_still_part_of_the_template(spark):
    notice = "<div><p>We moved to a new address.</p></div>"
    rows = [(i, "http://a.example/x", f"<body><div>{'' if i == 7 else notice}<section><p>Story number {'i' * i}.</p></section></div></body>") for i in range(1, 21)]
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story number {'i' * i}." for i in range(1, 21)}


def brute_force_size(a, b):
    """Elements that two trees ``(sign, text, children)`` can have in common, trying every order-keeping choice."""
    if a[0] != b[0]:
        return 0

    def best(xs, ys):
        if not xs or not ys:
            return 0
        both = brute_force_size(xs[0], ys[0])
        return max(best(xs[1:], ys), best(xs, ys[1:]), both + best(xs[1:], ys[1:]) if both else 0)

    return 1 + (a[1] == b[1]) + best(a[2], b[2])


def random_tree(rng, depth=0):
    inner = [random_tree(rng, depth + 1) for _ in range(rng.randint(0, 3 if depth < 3 else 0))]
    return (rng.choice("ab") if depth else "r", rng.randint(1, 2), inner)


def numbers(tree, depth=0):
    return [depth, ord(tree[0]), tree[1], *[n for inner in tree[2] for n in numbers(inner, depth + 1)]]


def test_tree_matching_finds_as_much_as_trying_everything():
    rng = random.Random(5)
    for _ in range(300):
        one, other = random_tree(rng), random_tree(rng)
        page, wrapper = html_text.Tree(numbers(one)), html_text.Tree(numbers(other))
        if not {1, 2} <= set(page.texts) & set(wrapper.texts):
            continue  # branches without common texts are left out on purpose
        matched = html_text.match_trees(page, wrapper)
        assert sum(1 + (page.texts[a] == wrapper.texts[b]) for a, b in matched.items()) == brute_force_size(one, other)
        order = [matched[a] for a in sorted(matched)]
        assert order == sorted(set(order))
        assert all(a == 0 or matched[page.parents[a]] == wrapper.parents[b] for a, b in matched.items())


def test_a_constant_line_goes_wherever_the_article_ends(spark):
    """Made-up stories of one to nine paragraphs, each followed by the same line in the same kind of element."""
    rows = [
        (i, "http://b.example/", f"<div>{''.join(f'<p>Part {n} of {i}.</p>' for n in range(i % 9 + 1))}<p>Thanks for reading.</p></div>") for i in range(30)
    ]
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: "\n\n".join(f"Part {n} of {i}." for n in range(i % 9 + 1)) for i in range(30)}


def test_deep_and_long_pages_are_read_whole(spark):
    pages = ["<div>" * 5000 + "<p>Deep.</p>", "<ul>" + "<li>Yes</li>" * 5000 + "<li>End.</li></ul>"] * 5
    rows = [(i, "http://c.example/", f"{page}<p>{i}</p>") for i, page in enumerate(pages)]
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i].endswith(str(i)) for i in range(10))
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_text.extract_text(empty).count() == 0


def test_patterns_read_very_long_texts(spark):
    """Each text repeats what a pattern may repeat, a million characters long."""
    repeats = {"email": ["a@b", ".c"], "ip": ["1", ".1"], "card": ["4", " 1"], "phone": ["+1", "(2"], "iban": ["GB12", " ABCD"], "name": ["Ann", "a"]}
    texts = [start + part * (1_000_000 // len(part)) for start, part in repeats.values()] + ["a.b-" * 250_000, "1-" * 500_000, "Ab Cd " * 160_000]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    found = df.select(*[F.size(F.regexp_extract_all("text", F.lit(p), F.lit(0))).alias(kind) for kind, p in personal_data.PATTERNS.items()]).collect()
    assert found[0]["email"] == 1 and len(found) == len(texts)
