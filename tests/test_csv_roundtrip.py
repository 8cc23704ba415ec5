"""CSV bodies written by Python's csv module read back to the same cells."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from turnout.functions.text import READER_NULL_TOKENS
from turnout.sources import csv_files

CELL = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\tx')), max_size=6)


@st.composite
def files(draw):
    width = draw(st.integers(1, 4))
    rows = draw(st.lists(st.lists(CELL, min_size=width, max_size=width), min_size=1, max_size=6))
    terminator = draw(st.sampled_from(["\r\n", "\n"]))
    return width, rows, terminator


@settings(max_examples=20, deadline=None)
@given(st.lists(files(), max_size=20))
def test_written_cells_read_back(spark, batch):
    bodies, want = [], []
    for file_id, (width, rows, terminator) in enumerate(batch):
        header = [f"h{i}" for i in range(width)]
        buf = io.StringIO()
        writer = csv.writer(buf, lineterminator=terminator, quoting=csv.QUOTE_MINIMAL)
        writer.writerow(header)
        for r in rows:
            writer.writerow(r)
        bodies.append((file_id, f"f{file_id}.csv", buf.getvalue()))
        for record_no, r in enumerate(rows, start=1):
            for j, value in enumerate(r, start=1):
                want.append((file_id, record_no, j, header[j - 1], None if value in READER_NULL_TOKENS else value))
    df = spark.createDataFrame(bodies, "file_id bigint, file_name string, body string")
    got = sorted(tuple(r) for r in csv_files.csv_export_scan(df).collect())
    assert got == sorted(want, key=lambda t: (t[0], t[1], t[2]))
