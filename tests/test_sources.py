import datetime as dt
import os
import zipfile

from pyspark.sql import functions as F

from helpers import rows_by
from patronage.sources.customers_csv import parse_customers_csv, read_customers_csv

HEADER = (
    "master_id,order_channel,last_order_channel,first_order_date,last_order_date,last_order_date_online,"
    "last_order_date_offline,order_num_total_ever_online,order_num_total_ever_offline,"
    "customer_value_total_ever_offline,customer_value_total_ever_online,interested_in_categories_12\n"
)


def test_customers_csv(spark, scratch):
    folder = f"{scratch}/csv"
    os.makedirs(folder)
    with open(f"{folder}/part-0.csv", "w", encoding="utf-8") as f:
        f.write(HEADER)
        f.write('k1,Android,Offline,2021-01-01,2021-02-01,,2021-02-01,1.0,2.0,10.5,0.0,"[WOMEN, KIDS]"\n')
        f.write('k2,iOS,iOS,2021-01-01,2021-02-01,2021-02-01,,3,0,0,99.99,"[]"\n')
        f.write('k3,"Desk""top, big","multi\nline",unknown,2021-02-01,,,,,,,"[MEN]"\n')
        # Made-up malformed row: a count that is not a number.
        f.write('k4,iOS,iOS,2021-01-01,2021-02-01,,,three,0,0,1,"[]"\n')
    out = read_customers_csv(spark, folder, f"{scratch}/quarantine")
    got = rows_by(out, "master_id")
    assert set(got) == {"k1", "k2", "k3"}
    assert got["k1"]["interested_in_categories_12"] == "[WOMEN, KIDS]"
    assert got["k1"]["last_order_date_online"] is None
    assert got["k2"]["order_num_total_ever_online"] == 3.0
    assert got["k3"]["order_channel"] == 'Desk"top, big' and got["k3"]["last_order_channel"] == "multi\nline"
    assert got["k3"]["order_num_total_ever_online"] is None
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 1


def test_large_csv_files_are_split(spark, scratch):
    folder = f"{scratch}/csv [1]"
    os.makedirs(folder)
    row = '{k},{n},"a ""b"", c",2021-01-01,2021-02-01,,,1.5,0,0,1,"[]"\n'
    with open(f"{folder}/plain {{a}}.csv", "w", encoding="utf-8") as f:
        f.write(HEADER + "".join(row.format(k="p", n=f" {n} ") for n in range(3000)))
    with open(f"{folder}/broken.csv", "w", encoding="utf-8") as f:
        f.write(HEADER + "".join(row.format(k="b", n=f'"{n}\n"') for n in range(3000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        parsed = parse_customers_csv(spark, f"{scratch}/csv*")
        tasks = parsed.select("master_id", F.spark_partition_id().alias("task")).distinct().groupBy("master_id").count().collect()
        got = parsed.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {r["master_id"]: r["count"] > 5 for r in tasks} == {"p": True, "b": False}
    assert len(got) == 6000 and {r["last_order_channel"] for r in got} == {'a "b", c'} and not any(r["_corrupt_record"] for r in got)
    assert {r["order_channel"] for r in got} == {f" {n} " for n in range(3000)} | {f"{n}\n" for n in range(3000)}


def _workbook(path, sheets, shared):
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                   + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets)) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   + "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/s{i + 1}.xml" Type="worksheet"/>' for i in range(len(sheets))) + "</Relationships>")
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}">' + "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in shared) + "</sst>")
        for i, body in enumerate(sheets.values()):
            z.writestr(f"xl/worksheets/s{i + 1}.xml", f'<worksheet xmlns="{ns}"><sheetData>{body}</sheetData></worksheet>')
