"""Both layouts of quote files, with made-up lines."""

from __future__ import annotations

import datetime as dt

from remitscope.sources.quote_files import read_quote_files

HEAD = "country_send,country_receive,company_name,ticket_size,timestamp,fx_rate_3,service_fee"


def test_both_layouts(spark, tmp_path):
    (tmp_path / "old.csv").write_text(f'{HEAD}\nUSD,INR,a,"1,500.00",3/4/2024 9:05,83.1,\nUSD,INR,a,"1,500.00",3/4/2024 9:05,83.1,\n')
    (tmp_path / "new.csv").write_text(f',{HEAD}\n7,GBP,INR," b\nc ",500,2024-03-04 09:05:01,"say ""x""",0.99\n,GBP,INR,b,500,09:05,,\n')
    got = sorted((tuple(r)[1:] for r in read_quote_files(spark, str(tmp_path)).collect()), key=str)
    old = (None, "USD", "INR", "a", "1,500.00", dt.datetime(2024, 3, 4, 9, 5), "83.1", None)
    new = ("7", "GBP", "INR", " b\nc ", "500", dt.datetime(2024, 3, 4, 9, 5, 1), 'say "x"', "0.99")
    assert got == sorted([old, old, new, (None, "GBP", "INR", "b", "500", None, None, None)], key=str)


def test_files_are_parsed_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEAD + "\nUSD,INR,lumen,500,2024-01-01 00:00:00,83.1,0.99\n")
    lines = read_quote_files(spark, str(tmp_path))
    assert lines.count() == 1 and not [f for f in lines.inputFiles() if f.endswith(".csv")]
