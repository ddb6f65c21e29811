"""DuckDB SQL stating what some queries return, used to test them."""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
