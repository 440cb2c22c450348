"""CSV files kept as text against Python's own CSV reader, and their load into the star."""

from __future__ import annotations

import csv
import io

import pytest
from carecount.schemas import RAW_FILES_SCHEMA
from carecount.sources.raw_files import csv_lines, numbered

# Made-up files: every way in which senders write the same cells.
ODD_FILES = {
    1: '﻿MES,AÑO,IPRESS,REGION\r\n1,2024,"POSTA ""A"", SEDE\r\nDOS",LIMA\r\n\r\n2,2024,,\r\n',
    2: '"AÑO","IPRESS"\n"2024",""""\n"2024",""\n2024\n2024,x,y,z\n,\n',
    3: "AÑO,MES\n",
    4: None,
    5: "",
    6: "AÑO,IPRESS\n2024, \"no quoted cell\" \n2024,5\" pipe\n2024,\"cell\"after\n",
    7: "\n\nAÑO,IPRESS\n1,a\rb\n" + '2,"' + 'long ""text""\n' * 20_000 + '"',
}


def test_lines_are_numbered_over_all_files(spark):
    files = spark.createDataFrame([(i, "f", "AÑO\n" + "1\n" * n) for i, n in ((5, 3), (2, 4), (9, 1), (7, 0))], RAW_FILES_SCHEMA)
    rows = numbered(csv_lines(files)).orderBy("line_no").collect()
    assert [(r.line_no, r.file_id, r.record_no) for r in rows] == [
        (1, 2, 1), (2, 2, 2), (3, 2, 3), (4, 2, 4), (5, 5, 1), (6, 5, 2), (7, 5, 3), (8, 9, 1)
    ]
