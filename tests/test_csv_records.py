"""CSV files that are larger than a block."""

import csv

import pytest

from clickseg.sources import csv_records as CR
from clickseg.sources.tables import EVENT_COLUMNS, read_events_csv


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_a_large_file_is_read_in_blocks(spark, scratch_dir, monkeypatch, end):
    # texts made up for the test: line breaks, quotes and commas at every place in a field, and a field longer than a block
    texts = ["a", 'b "c"', "d\ne", '"\n"', 'f,"\n,"g', "\n\nh", "i\r\nj", "k" * 300, "l\n" * 40 + "m", 'n\n""\n', "", "ö, ü"]
    rows = [(f"t{i}", texts[i % 12], i, -i, texts[i * 7 % 11], None, i / 4, i, texts[i // 12 % 12]) for i in range(3000)]
    with open(f"{scratch_dir}/events.csv", "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, lineterminator=end)
        out.writerow(EVENT_COLUMNS)
        out.writerows(rows)
        f.write(f't,5" wide,1,1,,,1,1,s{end}')  # a quote inside a field without quotes is text
    fresh = type(spark).newSession

    def small_blocks(self):
        session = fresh(self)
        session.conf.set("spark.sql.files.maxPartitionBytes", "1009")
        return session

    monkeypatch.setattr(type(spark), "newSession", small_blocks)
    assert CR._lines(spark, scratch_dir).select("file", "start").distinct().count() > 100
    got = read_events_csv(spark, scratch_dir)
    want = [tuple(None if v == "" else v for v in r) for r in rows] + [("t", '5" wide', 1, 1, None, None, 1.0, 1, "s")]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
