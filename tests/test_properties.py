"""Column functions checked against plain-Python definitions on generated
values, each example a batch of values in one Spark job."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from harvestry.functions.colors import crop_color
from harvestry.functions.text import normalize_label, round_half_up, shortest_decimal_text

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

labels = st.lists(
    st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("riceMAIZE \t xyz")), max_size=12)),
    min_size=1, max_size=60)
doubles = st.lists(st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)),
                   min_size=1, max_size=60)


def _column(spark, values, type_name):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_name}")


@SETTINGS
@given(values=labels)
def test_normalize_label_strips_only_outer_spaces(spark, values):
    got = [r[0] for r in _column(spark, values, "string").orderBy("i").select(normalize_label("v")).collect()]
    assert got == [None if v is None else v.lower().strip(" ") for v in values]


@SETTINGS
@given(values=labels)
def test_crop_color_ignores_only_case(spark, values):
    palette = {"rice": [255, 99, 71], "maize": [255, 215, 0], "chickpea": [50, 205, 50]}
    got = [r[0] for r in _column(spark, values, "string").orderBy("i").select(crop_color("v")).collect()]
    assert got == [palette.get(v.lower() if v is not None else None, [200, 200, 200]) for v in values]


def _half_up(value, places):
    return float(Decimal(repr(value)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@SETTINGS
@given(values=doubles)
def test_round_half_up_on_decimal_text(spark, values):
    got = [r[0] for r in _column(spark, values, "double").orderBy("i").select(round_half_up("v", 1)).collect()]
    assert got == [None if v is None else _half_up(v, 1) for v in values]


@SETTINGS
@given(values=st.lists(st.floats(min_value=-180, max_value=180, allow_nan=False), min_size=1, max_size=60))
def test_shortest_text_reads_back_and_is_shortest(spark, values):
    got = [r[0] for r in _column(spark, values, "double").orderBy("i").select(shortest_decimal_text("v")).collect()]
    for text, value in zip(got, values):
        assert float(text) == value and "e" not in text.lower()
        digits = len(text.replace("-", "").replace(".", "").lstrip("0"))
        assert digits <= max(1, len(repr(value).replace("-", "").replace(".", "").lstrip("0").split("e")[0]))
