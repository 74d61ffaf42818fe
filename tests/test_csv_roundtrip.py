"""Round trip: files written by Python's csv module parse back to their fields."""

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlake.sources.csv_text import csv_records

# Field text drawn from characters that matter to CSV: separators, quotes,
# line breaks, spaces, accents.
FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\tçã;x1')), max_size=12)


@st.composite
def export_file(draw):
    width = draw(st.integers(min_value=1, max_value=5))
    header = [f"col{i}" for i in range(width)]
    rows = draw(st.lists(st.lists(FIELD, min_size=width, max_size=width), max_size=6))
    # A record whose only field is empty is written as an empty line, which
    # readers skip; keep such records out of the comparison.
    rows = [r for r in rows if not (width == 1 and r[0] == "")]
    crlf = draw(st.booleans())
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\r\n" if crlf else "\n")
    writer.writerow(header)
    writer.writerows(rows)
    return buf.getvalue(), header, rows


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=st.lists(export_file(), min_size=1, max_size=15))
def test_written_files_parse_back(spark, files):
    data = [(f"f{i}.csv", content) for i, (content, _, _) in enumerate(files)]
    df = spark.createDataFrame(data, "file_name string, content string")
    got = {}
    for r in csv_records(df).collect():
        got.setdefault(r.file_name, []).append((r.line_number, tuple(r.header), tuple(r.fields)))
    for i, (content, header, rows) in enumerate(files):
        parsed = sorted(got.get(f"f{i}.csv", []))
        assert [fields for _, _, fields in parsed] == [tuple(r) for r in rows], content
        assert all(h == tuple(header) for _, h, _ in parsed)
