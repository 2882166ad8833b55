"""Every named job of the library, found by signature: public functions ``job(spark, base_dir)``
of the plan modules."""

from __future__ import annotations

import inspect

from seatwise.plans import chronology, dataset, roster, tenure


def jobs() -> dict:
    out = {}
    for module in (tenure, chronology, roster, dataset):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and params[:2] == ["spark", "base_dir"]:
                out[name] = fn
    return out
