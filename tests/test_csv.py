"""CSV export reads back to the same values."""

import os

from erpscope import schemas
from erpscope.plans.refresh import export_csv
from tests.rows import d, make


def test_round_trip_keeps_blanks_quotes_and_text(spark, scratch):
    # Made-up product rows with awkward text.
    rows = [
        dict(product_id=1, product_name="Desk lantern ", category_name="Bath and Linen ", price=d("9.99")),
        dict(product_id=2, product_name='He said "hi", ok', category_name="Two  blanks", price=d("0.10")),
        dict(product_id=3, product_name="  lead", category_name="Peña, Zoë", price=None),
        dict(product_id=4, product_name="", category_name=None, department_name="line\nbreak"),
    ]
    df = make(spark, schemas.PRODUCTS, rows)
    back = export_csv(spark, df, os.path.join(scratch, "p"))
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    files = [f for f in os.listdir(os.path.join(scratch, "p")) if f.endswith(".csv")]
    assert len(files) == 1
    text = open(os.path.join(scratch, "p", files[0]), encoding="utf-8").read()
    assert text.splitlines()[0] == ",".join(f.name for f in schemas.PRODUCTS.fields)
    assert '"He said ""hi"", ok"' in text


def test_loss_lines_export_reads_back(spark, scratch):
    from erpscope.plans.order_reports import loss_lines
    from erpscope.plans.refresh import loss_lines_export
    from tests.conftest import sf_dir

    base = sf_dir("sf0.001")
    back = loss_lines_export(spark, base, os.path.join(scratch, "loss"))
    want = loss_lines(spark, base)
    assert back.count() == want.count()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
