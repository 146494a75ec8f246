"""Score-text parsing against Python's re module on generated texts."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from touchline.functions.text import parse_score

PLAIN = re.compile(r"([0-9]+)[–-]([0-9]+)")
SHOOT = re.compile(r"\(([0-9]+)\)([0-9]+)[–-]([0-9]+)\(([0-9]+)\)")


def expected(text):
    if text is None:
        return (False, False, None, None, None, None)
    t = text.strip(" ")
    m = PLAIN.fullmatch(t)
    if m:
        return (True, False, int(m[1]), int(m[2]), None, None)
    m = SHOOT.fullmatch(t)
    if m:
        return (True, True, int(m[2]), int(m[3]), int(m[1]), int(m[4]))
    return (False, False, None, None, None, None)


digits = st.integers(0, 12).map(str)
dash = st.sampled_from(["–", "-", "—", ":"])
plain = st.builds(lambda a, d, b: f"{a}{d}{b}", digits, dash, digits)
shoot = st.builds(lambda p, a, d, b, q: f"({p}){a}{d}{b}({q})", digits, digits, dash, digits, digits)
noise = st.text(alphabet="0123456789()–- x", max_size=8)
texts = st.one_of(st.none(), plain, shoot, noise,
                  st.builds(lambda s: f" {s} ", st.one_of(plain, shoot)))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=1, max_size=60))
def test_parse_score_matches_python_regex(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [tuple(r.p) for r in df.select(parse_score("s").alias("p")).collect()]
    assert got == [expected(v) for v in values]
