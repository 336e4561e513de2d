"""Reference SQL kept beside the jobs it describes.

Each query's reference SQL states, over the source tables registered as views
under their table names, what the job of the same name returns. It lives in a
``<name>.sql`` file of this package or as a ``<NAME>_SQL`` constant in the
``*_sql`` module beside the job. The test-suite runs it in DuckDB and compares.
"""

from __future__ import annotations

import importlib
from importlib import resources

_MODULES = ["normalized_sql", "wide_sql", "merging_sql", "provisioning_sql", "quality_sql"]


def _constants() -> dict[str, str]:
    found: dict[str, str] = {}
    for mod in _MODULES:
        try:
            m = importlib.import_module(f"{__package__}.{mod}")
        except ModuleNotFoundError:
            continue
        for attr in dir(m):
            if attr.endswith("_SQL") and isinstance(getattr(m, attr), str):
                found[attr[:-4].lower()] = getattr(m, attr)
    return found


def available() -> list[str]:
    files = {p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")}
    return sorted(files | set(_constants()))


def load(name: str) -> str:
    path = resources.files(__package__).joinpath(f"{name}.sql")
    if path.is_file():
        return path.read_text(encoding="utf-8")
    return _constants()[name]
