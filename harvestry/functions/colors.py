"""Map colours of crops on the dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RGB colours the dashboard map uses: rice, maize and chickpea stand out, every
# other crop (and a missing one) is grey.
CROP_COLORS = {
    "rice": (255, 99, 71),
    "maize": (255, 215, 0),
    "chickpea": (50, 205, 50),
}
DEFAULT_COLOR = (200, 200, 200)


def _rgb(values: tuple[int, int, int]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def crop_color(label: Column | str) -> Column:
    """Case-insensitive colour lookup; surrounding spaces or tabs do not match."""
    label = F.col(label) if isinstance(label, str) else label
    palette = F.create_map(*[x for name, rgb in CROP_COLORS.items() for x in (F.lit(name), _rgb(rgb))])
    return F.coalesce(F.try_element_at(palette, F.lower(label)), _rgb(DEFAULT_COLOR))
