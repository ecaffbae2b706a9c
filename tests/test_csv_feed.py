import os

from pyspark.sql import functions as F

from careops.plans.warehouse import build_warehouse, warehouse_for
from careops.sources.feeds import EXTRACT_HEADERS, import_csv, read_feeds, read_raw_csv


def test_raw_csv_keeps_file_order_and_text(spark, scratch_dir):
    # Made-up procedure extract: quoted commas, doubled quotes, tab padding,
    # an empty id and rows whose ids are not in file order.
    text = (
        "ProcedureID,ProcedureName,AppointmentID\n"
        '12,"X-rays, CT scans, MRI scans",500\n'
        '3,"Say ""ahh"" exam",499\n'
        ',\tPadded name\t,501\n'
        "7,,502\n"
    )
    folder = os.path.join(scratch_dir, "procs")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w") as f:
        f.write(text)
    df = read_raw_csv(spark, folder, "procedure_feed").withColumnRenamed("procedure_id", "pid")
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [
        (0, 12, "X-rays, CT scans, MRI scans", 500),
        (1, 3, 'Say "ahh" exam', 499),
        (2, None, "\tPadded name\t", 501),
        (3, 7, "", 502),
    ]


def test_quoted_line_breaks_and_several_files(spark, scratch_dir):
    # Made-up procedure extract in two files; a name runs over two lines.
    header = "ProcedureID,ProcedureName,AppointmentID\n"
    for name, rows in [("b.csv", "3,Last,3\n"), ("a.csv", '1,"Two\nlines",1\n2,Plain,2\n')]:
        with open(os.path.join(scratch_dir, name), "w") as f:
            f.write(header + rows)
    rows = sorted(tuple(r) for r in read_raw_csv(spark, scratch_dir, "procedure_feed").collect())
    assert rows == [(0, 1, "Two\nlines", 1), (1, 2, "Plain", 2), (2, 3, "Last", 3)]


def _content(tables):
    return {name: tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64(*sorted(df.columns)))).first()) for name, df in tables.items()}


def test_csv_and_parquet_extracts_give_the_same_warehouse(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "sf0.001")
    for name, df in read_feeds(spark, source).as_dict().items():
        if name in EXTRACT_HEADERS:
            df = df.orderBy("src_ord").select(*[F.col(c).alias(h) for c, h in EXTRACT_HEADERS[name].items()])
        options = {"header": True, "escape": '"', "quoteAll": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        df.coalesce(1).write.options(**options).csv(f"{scratch_dir}/csv/{name}.csv")
    import_csv(spark, f"{scratch_dir}/csv", f"{scratch_dir}/feeds")
    built = build_warehouse(read_feeds(spark, f"{scratch_dir}/feeds"))
    assert _content(built.tables) == _content(warehouse_for(spark, source).tables)
