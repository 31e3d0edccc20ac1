"""Every metric-file row is either a reading or a reject."""

import math

from evotrace.operators import readings as R

#: Rows made up for the test, and the reason why each can't be read.
ROWS = {
    "1,-nan": None, "2,+NaN": None, "3,infinity": None, "4,-inf": None, "5,.5": None, "6,1.": None,
    "12345678901234567890,1": "bad_timestamp", "1.5,2": "bad_timestamp", "7,x": "bad_value",
    "8,1-2": "bad_value", "": "too_few_fields", "9;1": "too_few_fields",
}


def test_each_row_is_read_or_rejected(spark):
    lines = spark.createDataFrame([("/elsewhere/a/fitness", i, line) for i, line in enumerate(ROWS)],
                                  "path string, line_no bigint, line string")
    read = {r["line_no"]: r for r in R.readings(lines).collect()}
    rejected = {r["line_no"]: r["reason"] for r in R.rejects(lines).collect()}
    for i, reason in enumerate(ROWS.values()):
        assert rejected.get(i) == reason and (i in read) == (reason is None)
        assert i not in read or read[i]["timestamp"] is not None and read[i]["value"] is not None
    assert math.isnan(read[0]["value"]) and math.isnan(read[1]["value"])
