"""DuckDB SQL stating what the exact queries return.

Each ``sql/<query>.sql`` reads the tables as views named ``taxi_trips``,
``taxi_zones`` and ``book_texts``. They are independent statements of the
same results, used to test the Spark queries; approximate, sampled and
streaming queries have none.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def all_expected_sql() -> dict[str, str]:
    folder = resources.files(__package__).joinpath("sql")
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in sorted(folder.iterdir(), key=lambda p: p.name) if p.name.endswith(".sql")}
