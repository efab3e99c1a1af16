"""Every job by name. A job takes a session, a data folder and keyword options."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from fareweather import analytics, learning, plans, quality, streaming

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(package, name)
    for package in (plans, streaming, quality, analytics, learning)
    for name in package.__all__
}
