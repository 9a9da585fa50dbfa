"""The refresh over a folder of real CSV files, which change between runs."""

from __future__ import annotations

from retailflow.plans.refresh import refresh_from_files

# Made-up sales and aisles for the test.
SALES = "Date,Product Category,Price,Discount,Customer Segment,Marketing Spend ($),Units_Sold\n2024-01-05,Books,10,10,Regular,1.5,3\n"
AISLES = "aisle_id;aisle\n1;fruit\n2;milk\n"


def test_tables_follow_the_files(spark, tmp_path):
    folder, warehouse = tmp_path / "csv files", str(tmp_path / "warehouse")
    (folder / "drop 1+ü").mkdir(parents=True)
    sales = folder / "drop 1+ü" / "sales new.csv"

    def refresh() -> dict:
        tables = refresh_from_files(spark, str(folder), warehouse, fmt="ORC").collect()
        assert {r["format"] for r in tables} == {"orc"}
        found = {f"{r['layer']}.{r['table_name']}": r["rows"] for r in tables}
        assert {name: spark.table(name).count() for name in found} == found
        return found

    sales.write_text(SALES)
    first = refresh()
    assert first["bronze.sales"] == first["silver.sales"] == 1 and "bronze.aisles" not in first
    assert spark.table("bronze.sales").first()["_source_file"].endswith("drop 1+ü/sales new.csv")
    (folder / "aisles.csv").write_text(AISLES)
    sales.write_text(SALES + "2024-01-06,Toys,5,,,,1\n")
    assert refresh() == {**first, "bronze.sales": 2, "silver.sales": 2, "gold.monthly_by_category": 2, "gold.segment_by_category": 2, "bronze.aisles": 2}
    (folder / "aisles.csv").unlink()
    sales.write_text(SALES)
    assert refresh() == first
    assert not spark.catalog.tableExists("bronze.aisles")
