import datetime as dt
import os
from gannet.plans.delivery import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from gannet.session import fresh_path, work_root
from gannet.sources.tables import read_csv


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_read_csv_types_missing_values_and_header(spark):
    folder = _local(fresh_path(work_root(spark), "csv-in"))
    os.makedirs(folder)
    # Made-up rows: a byte-order mark, padded header names, NA and empty fields.
    with open(os.path.join(folder, "stores.csv"), "w", encoding="utf-8") as f:
        f.write("\ufeffStore, Type ,Size\n1,A,151315\n2,NA,\n3,B,202307\n")
    df = read_csv(spark, folder, name="stores")
    rows = sorted(df.collect())
    assert df.columns == ["Store", "Type", "Size"]
    assert rows[1].Type is None and rows[1].Size is None and rows[2].Size == 202307


def test_read_csv_returns_quoted_text_as_written_and_bad_times_as_null(spark):
    folder = _local(fresh_path(work_root(spark), "csv-quoted"))
    os.makedirs(folder)
    # Made-up reviews: line breaks, quotes, commas, backslashes and padding inside quoted text.
    texts = ['a "quoted", text', "two\r\nlines\rand\nmore", "back\\slash\\", "  padded  ", '\\"', "é 🙂", "#x", "'"]
    header = ("review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,"
              "review_answer_timestamp,extra\n")
    with open(os.path.join(folder, "reviews.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(header)
        for i, text in enumerate(texts):
            f.write(f'"r{i}","o",5,NA,"{text.replace(chr(34), chr(34) * 2)}","2021-13-45","2021-02-03 04:05:06.000007",x\n')
        f.write('"last",,NaN,"","NaN",unknown,,\n')
    rows = {r.review_id: r for r in read_csv(spark, folder, name="order_reviews").collect()}
    assert [rows[f"r{i}"].review_comment_message for i in range(len(texts))] == texts
    assert all(r.review_comment_title is None and r.review_creation_date is None for r in rows.values())
    assert rows["r0"].review_answer_timestamp == dt.datetime(2021, 2, 3, 4, 5, 6, 7) and rows["r0"].review_score == 5
    assert set(rows["last"][1:]) == {None}
