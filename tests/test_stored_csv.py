"""Cleaning of CSV folders, against pandas on the same files and over different spreads of rows."""

import glob
import os

import numpy as np
import pandas as pd
import pytest

from tableaudit.plans.stored_csv import clean_csv_folder
from tableaudit.sources.csv_folder import column_types, read_cell_texts, typed

HEADER = 'id,"say ""x""",amount,flag,empty,mixed,mixed,big,note\n'
ROWS = ['1,a,10,True,,1,x,12345678901234567890,"two\nlines"\n', '2,NA,11.5,false,NaN,2,,1,"a, b"\n', "\n", "2,NA,11.5,false,null,2,n/a,1,\"a, b\"\n",
        '3,b,,TRUE,,3\n', '4,b,12,true,,x,y,3," kept "\n', '5,"",13,true,,5,y,4,None\n', "6,b,14,true,,6,y,5,-\n", "7,b,1e3,true,,6,y,5,-\n"]


def _folder(scratch, name, spread):
    path = os.path.join(scratch, name)
    os.makedirs(path)
    for i in range(max(spread) + 1):
        with open(os.path.join(path, f"part-{i}.csv"), "w", encoding="utf-8") as f:
            f.write(("﻿" if i == 0 else "") + HEADER + "".join(r for r, s in zip(ROWS, spread) if s == i))
    return path


@pytest.mark.parametrize("spread", [[0] * 9, [0, 1, 2, 3, 4, 4, 3, 2, 1], [1, 0, 0, 2, 2, 2, 2, 2, 4]])
def test_cleaning_does_not_depend_on_how_rows_are_spread(spark, scratch, spread):
    folder = _folder(scratch, "in", spread)
    found = clean_csv_folder(spark, folder, os.path.join(scratch, "out")).toPandas()
    frame = pd.concat([pd.read_csv(f, dtype=str, encoding="utf-8-sig") for f in glob.glob(folder + "/*")])
    assert found.column_name.tolist() == frame.columns.tolist() == ["id", 'say "x"', "amount", "flag", "empty", "mixed", "mixed.1", "big", "note"]
    assert found.inferred_type.tolist() == ["bigint", "string", "double", "boolean", "double", "string", "string", "double", "string"]
    assert found.missing_before.tolist() == frame.isna().sum().tolist()
    distinct = frame.drop_duplicates()
    assert set(found.rows_before) == {len(frame)} and set(found.rows_after) == {len(distinct)} == {7}
    gaps = distinct.isna().sum()
    assert found.filled.tolist() == [0 if name == "empty" else gaps[name] for name in frame]
    amount = distinct.amount.astype(float).fillna(distinct.amount.astype(float).median())
    q1, q3 = np.percentile(amount, [25, 75])
    assert found.clipped[2] == ((amount < q1 - 1.5 * (q3 - q1)) | (amount > q3 + 1.5 * (q3 - q1))).sum() == 1
    back = pd.concat([pd.read_csv(f, dtype=str) for f in glob.glob(os.path.join(scratch, "out", "table", "part-*"))])
    assert len(back) == 7 and sorted(back.id) == list("1234567") and "two\nlines" in set(back.note)
    assert spark.read.parquet(os.path.join(scratch, "out", "change_log")).count() == (found.filled > 0).sum() + (found.clipped > 0).sum() + 1


def test_whole_integers_keep_their_digits(spark, scratch):
    path = os.path.join(scratch, "big")
    os.makedirs(path)
    open(os.path.join(path, "a.csv"), "w").write("n\n12345678901234567891\n-3\n")
    texts = read_cell_texts(spark, path)
    assert {int(r[0]) for r in typed(texts, column_types(texts)).collect()} == {12345678901234567891, -3}


def test_rows_beyond_the_header_and_empty_folders_fail(spark, scratch):
    path = os.path.join(scratch, "long")
    os.makedirs(path)
    open(os.path.join(path, "a.csv"), "w").write("a,b\n1,2\n1,2,3\n")
    with pytest.raises(Exception, match="more fields than the header"):
        read_cell_texts(spark, path).collect()
    os.makedirs(os.path.join(scratch, "none"))
    open(os.path.join(scratch, "none", "a.csv"), "w").close()
    with pytest.raises(ValueError, match="header"):
        read_cell_texts(spark, os.path.join(scratch, "none"))
