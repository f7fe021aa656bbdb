"""Reference SQL kept beside the jobs: each file states in plain SQL what the
job of the same name returns, over the tables registered as views."""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    from panelkit.plans.reference_queries import REFERENCE_QUERIES
    from panelkit.plans.reference_studies import REFERENCE_STUDIES

    out = REFERENCE_QUERIES | REFERENCE_STUDIES
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
