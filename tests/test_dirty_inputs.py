"""Dirty inputs: a typed vehicle sheet read from CSV, a messy code page, and properties of
the time parser and the significant-digit rounding against Python references."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wreckon.functions.calendar import parse_local_time
from wreckon.functions.numeric import round_significant
from wreckon.plans.demographics import vehicle_counts_clean, vehicle_pairing_failures
from wreckon.sources.code_pages import event_code_table
from wreckon.sources.csv_io import csv_scan

# A made-up registration sheet (with its file row number): upper-case names, blank
# trailing header columns, CRLF
# line ends, quoted numbers with commas next to bare ones, one misspelt name and the
# out-of-state row at the end.
SHEET = (
    "ROW,COUNTIES,AUTOS,TRUCKS,TRLRS,MISC,TOTAL,,,,,\r\n"
    '1,ASH,"1,000",20,3,1,"1,024",,,,,\r\n'
    '2,BIRCH,900,"1,100",0,0,"2,000",,,,,\r\n'
    "3,DEL CEDER,250,0,0,0,250,,,,,\r\n"
    "4,OUT OF STATE,7,0,0,0,7,,,,,\r\n"
)


def test_vehicle_sheet_from_csv(spark):
    folder = tempfile.mkdtemp(prefix="sheet-")
    with open(os.path.join(folder, "vehicles.csv"), "w", newline="") as f:
        f.write(SHEET)
    raw = csv_scan(spark, folder)
    sheet = raw.select(
        F.lit("CA").alias("state"),
        F.col("ROW").cast("int").alias("row_no"),
        *[F.col(c).cast("string").alias(c.lower()) for c in ("COUNTIES", "AUTOS", "TRUCKS", "TRLRS", "MISC", "TOTAL")],
    )
    population = spark.createDataFrame(
        [("CA", name, 0, 10, 5, 5) for name in ("Ash", "Birch", "Del Cedar")],
        "state string, ctyname string, agegrp int, tot_pop long, tot_male long, tot_female long",
    )
    clean = {r.county: (r.autos, r.trucks, r.total) for r in vehicle_counts_clean(sheet, population).collect()}
    assert clean == {"Ash": (1000, 20, 1024), "Birch": (900, 1100, 2000), "Del Cedar": (250, 0, 250)}
    assert vehicle_pairing_failures(sheet, population).count() == 0
    # One county name too many: the state is rejected as a whole.
    more = population.unionByName(spark.createDataFrame([("CA", "Elm", 0, 1, 1, 0)], population.schema))
    assert vehicle_counts_clean(sheet, more).count() == 0
    assert vehicle_pairing_failures(sheet, more).first().state == "CA"


def test_messy_code_page(spark):
    # A made-up page: attributes, upper-case tags, a nested tag, entities (one escaped
    # twice), blank runs and a second table that must be ignored.
    html = (
        "<html><body><p>intro</p><TABLE class='x'><TR><TH>Code</TH><TH>Text</TH></TR>"
        "<tr class=odd><td> 301 </td><td>  Road <b>closed</b>\n &amp; detour&nbsp;&nbsp;signed </td><td>n</td></tr>"
        "<tr><td>302</td><td>&quot;Queue&quot; &lt;1 km&gt; &amp;lt;x</td></tr></TABLE>"
        "<table><tr><td>999</td><td>other</td></tr></table></body></html>"
    )
    pages = spark.createDataFrame(
        [(1, "u", datetime(2020, 1, 1), html), (2, "u", datetime(2021, 1, 1), "<p>no tables</p>")],
        "page_id long, url string, fetched_at timestamp_ntz, html string",
    )
    got = sorted((r.tmc, r.event_description) for r in event_code_table(pages).collect())
    assert got == [(301, "Road closed & detour signed"), (302, '"Queue" <1 km> &lt;x')]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(
    st.datetimes(min_value=datetime(1900, 1, 1), max_value=datetime(2100, 1, 1)).map(lambda d: d.strftime("%Y-%m-%d %H:%M:%S")),
    st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.0+)?\Z"),
    st.text(max_size=25),
), min_size=1, max_size=40))
def test_parse_local_time_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(parse_local_time(F.col("s")).alias("t")).collect()]

    def reference(text):
        head = text[:19]
        if len(head) != 19 or not all(c.isdigit() for i, c in enumerate(head) if i not in (4, 7, 10, 13, 16)):
            return None
        if head[4] != "-" or head[7] != "-" or head[10] != " " or head[13] != ":" or head[16] != ":":
            return None
        if not head.isascii():
            return None
        try:
            return datetime.strptime(head, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None

    assert got == [reference(t) for t in texts]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(
    st.fractions(min_value=0, max_value=1000, max_denominator=10_000).map(float),
    st.floats(min_value=1e-6, max_value=1e6),
), min_size=1, max_size=40))
def test_round_significant_matches_decimal(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.y for r in df.select(round_significant(F.col("x")).alias("y")).collect()]
    for v, g in zip(values, got):
        if v == 0:
            assert g == 0.0
            continue
        d = Decimal(v)
        want = float(d.quantize(Decimal(1).scaleb(d.adjusted() - 1), rounding=ROUND_HALF_EVEN))
        assert g == want or abs(g - want) <= 1e-12 * abs(want), (v, g, want)
