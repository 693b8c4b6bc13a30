"""Readers: declared schemas, header names, encodings, missing inputs."""

import os

import pytest
from pyspark.sql import functions as F

from erpscope.plans import extract_jobs as exj
from erpscope.plans.frame import EmptyScopeError
from erpscope.plans.frame_reports import kpi_summary
from erpscope.sources.csv_io import write_csv
from erpscope.sources.extract import read_extract
from erpscope.sources.tables import Tables, read_table, read_table_csv
from tests.conftest import sf_dir


def test_missing_table_names_the_input(spark, scratch):
    with pytest.raises(FileNotFoundError, match="order_items"):
        read_table(spark, scratch, "order_items")
    with pytest.raises(FileNotFoundError, match="extract"):
        read_extract(spark, os.path.join(scratch, "nope.csv"), fmt="csv")


def test_extract_csv_in_latin1_with_padded_lower_headers(spark, scratch):
    base = sf_dir("sf0.001")
    raw = Tables(spark, base).raw_supply_lines
    pdf = raw.limit(20).toPandas()
    # Made-up accented name written in the extract's single-byte encoding.
    for c in pdf.columns:
        if pdf[c].dtype == object:
            pdf[c] = pdf[c].map(lambda v: v.encode("latin-1", "replace").decode("latin-1")
                                if isinstance(v, str) else v)
    pdf.loc[0, "customer_fname"] = "Peña"
    pdf.columns = [f" {c.lower()} " for c in pdf.columns]
    path = os.path.join(scratch, "extract.csv")
    pdf.to_csv(path, index=False, encoding="latin-1")
    back = read_extract(spark, path, fmt="csv")
    assert back.columns == raw.columns
    rows = {r.landing_seq: r for r in back.collect()}
    first = pdf.iloc[0]
    assert rows[int(first[" landing_seq "])].customer_fname == "Peña"
    prof = exj.extract_profile(spark, back).collect()[0]
    assert (prof.n_rows, prof.n_columns) == (20, 52)
    assert exj.extract_preview(spark, back).count() == 5


def test_clean_table_csv_maps_null_tokens_and_types(spark, scratch):
    path = os.path.join(scratch, "products.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(" Product_Id ,PRODUCT_NAME,category_id,category_name,department_id,department_name,price\n")
        fh.write("1,Desk lantern ,13,Electronics,1,Tech,41.25000168\n")
        fh.write('2,NA,x,n/a,2, ,\n3.0,"two\nlines",7.0,nil,2.5,N/A,NULL\n')
    df = read_table_csv(spark, path, "products")
    rows = {r.product_id: r for r in df.collect()}
    assert rows[1].product_name == "Desk lantern " and str(rows[1].price) == "41.25"
    assert rows[2].product_name is None and rows[2].category_id is None and rows[2].category_name is None
    assert rows[2].department_name == " "  # blanks are a value
    assert tuple(rows[3]) == (3, "two\nlines", 7, "nil", None, None, None)


def test_clean_csv_times_in_a_given_layout(spark, scratch):
    base = Tables(spark, sf_dir("sf0.001"))
    some = base.sales_orders.filter("order_date IS NOT NULL").limit(20)
    for layout in ("M/d/yyyy H:mm", "yyyy-MM-dd HH:mm"):
        path = os.path.join(scratch, layout.replace("/", "").replace(" ", "").replace(":", ""))
        times = {c: F.date_format(c, layout) for c in ("order_date", "shipping_date")}
        write_csv(some.withColumns(times), path)
        back = read_table_csv(spark, path, "sales_orders", time_format=layout)
        assert back.schema == some.schema and back.exceptAll(some).isEmpty()
        assert back.count() == some.count()
    with pytest.raises(FileNotFoundError, match="customers"):
        read_table_csv(spark, os.path.join(scratch, "none.csv"), "customers")


def test_reports_on_an_empty_scope_raise(spark):
    with pytest.raises(EmptyScopeError, match="Atlantis"):
        kpi_summary(spark, sf_dir("sf0.001"), markets=["Atlantis"])
