"""Helpers for inspecting Spark query plans."""

import io
from contextlib import redirect_stdout


def physical_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
