"""Property test: the Spark parse against a plain-Python statement of the same rules.

Lines are generated from made-up token pieces, including dirty ones.
"""

from __future__ import annotations

import calendar
import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import log_frame
from weblens.operators import records as rec

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def python_parse(line: str):
    """The parse rules written out in Python for one line (fields or None)."""
    t = line.rstrip(" ").split(" ")
    status = int(t[8]) if len(t) > 8 and re.fullmatch(r"[+-]?[0-9]+", t[8]) else None
    if status is not None and not -(2**31) <= status < 2**31:
        status = None
    if len(t) < 12 or t[3] == "" or status is None:
        return None
    tl = t[3][1:]
    m = re.fullmatch(r"([0-9]{2})/([A-Z][a-z]{2})/([0-9]{4}):([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])", tl)
    when = None
    if m and m.group(2) in MONTHS:
        day, mon, year = int(m.group(1)), MONTHS.index(m.group(2)) + 1, int(m.group(3))
        if year >= 1 and 1 <= day <= calendar.monthrange(year, mon)[1]:
            when = dt.datetime(year, mon, day, int(m.group(4)), int(m.group(5)), int(m.group(6)))
    ref = t[10]
    if len(ref) < 8:
        domain = ref
    else:
        bare = ref.replace('"', "").replace("http://", "").replace("https://", "")
        domain = bare[: bare.index("/")] if bare.find("/") > 0 else bare
    size = int(t[9]) if re.fullmatch(r"[+-]?[0-9]+", t[9]) and abs(int(t[9])) < 2**63 else None
    return (t[0], t[6], status, size, t[10], t[11], status < 400, when, domain)


piece = st.sampled_from(["-", "", "x", "GET", '"-"', "HTTP/1.1\"", "a b", "ü", "+12", "007", "2147483648", "-3"])
day = st.sampled_from(["01", "1", "29", "30", "31", "00", "15"])
month = st.sampled_from(MONTHS + ["may", "MAY", "Foo"])
year = st.sampled_from(["2024", "2023", "0999", "24"])
clock = st.sampled_from(["00:00:00", "23:59:59", "24:00:00", "10:60:00", "10:00:60", "7:00:00"])
referer = st.sampled_from(
    ['"-"', '"http://a.example/x"', '"https://b.example:8443/y?q=1"', '"HTTP://C.example/"', '"/local"',
     '"android-app://com.x/"', '"http://d.example"', '"ab"', '"https://www.site.example/p/q"']
)
status = st.sampled_from(["200", "304", "399", "400", "404", "500", "+200", "y", "2147483648", "-1"])
size = st.sampled_from(["0", "123", "-", "12a", "+5", "99999999999"])


@st.composite
def lines(draw):
    stamp = f"[{draw(day)}/{draw(month)}/{draw(year)}:{draw(clock)}"
    tokens = [draw(piece | st.just("10.0.0.1")), "-", draw(piece), stamp, "+0000]", '"GET', draw(piece | st.just("/brewing")),
              'HTTP/1.1"', draw(status), draw(size), draw(referer), draw(piece | st.just('"Mozilla/5.0'))]
    tokens += draw(st.lists(piece, max_size=3))
    cut = draw(st.integers(min_value=8, max_value=len(tokens)))
    spacer = draw(st.sampled_from([" ", " ", " ", "  "]))
    text = " ".join(tokens[:cut])
    if spacer == "  ":
        text = text.replace(" ", "  ", 1)
    return text + draw(st.sampled_from(["", " ", "   "]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(lines(), min_size=20, max_size=40))
def test_parse_matches_the_rules(spark, batch):
    df = rec.with_referer_domain(rec.with_event_time(rec.records(log_frame(spark, batch))))
    got = {
        r.line_no: (r.remote_addr, r.request, r.status, r.body_bytes_sent, r.http_referer, r.http_user_agent,
                    r.is_valid, r.event_time, r.referer_domain)
        for r in df.collect()
    }
    want = {i + 1: python_parse(line) for i, line in enumerate(batch)}
    assert got == {k: v for k, v in want.items() if v is not None}
