"""The deployment's configuration file. See `tallyhouse.example.toml`."""

from __future__ import annotations

import os
import tomllib
from dataclasses import dataclass, field
from pathlib import Path
from string import Template
from typing import Any

from tallyhouse.functions.money import Tariff
from tallyhouse.plans.extraction import (
    DEFAULT_POLLING_CONFIG,
    LiveSources,
    PollingConfig,
)
from tallyhouse.sources.documents import DocumentStore
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.rest import HttpTransport

_SOURCES = {
    "order_system": DocumentStore,
    "loyalty_database": Database,
    "courier_service": HttpTransport,
}


@dataclass(frozen=True)
class Config:
    """Settings for the live sources, polling, tariff, and target database and tables.

    If no tariff is set, the marts keep their current one.
    """

    sources: LiveSources = field(default_factory=LiveSources)
    polling: PollingConfig = DEFAULT_POLLING_CONFIG
    tariff: Tariff | None = None
    database: Database | None = None
    table_names: dict[str, str] = field(default_factory=dict)

    @classmethod
    def read(cls, path: str) -> Config:
        """Read a TOML file, expanding `${NAME}` environment variables in strings so secrets stay out of the file."""
        sections = _expand_env_vars(
            tomllib.loads(Path(path).read_text(encoding="utf-8"))
        )
        tariff = (
            Tariff.from_terms(sections.pop("tariff")) if "tariff" in sections else None
        )
        database = (
            Database(**sections.pop("target_database"))
            if "target_database" in sections
            else None
        )
        polling = PollingConfig(**sections.pop("polling", {}))
        table_names = sections.pop("target_tables", {})
        if unknown := sections.keys() - _SOURCES.keys():
            raise ValueError(
                f"{path} has unknown sections: {', '.join(sorted(unknown))}"
            )
        sources = LiveSources(
            **{name: _SOURCES[name](**values) for name, values in sections.items()}
        )
        return cls(sources, polling, tariff, database, table_names)


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {
            key: _expand_env_vars(nested_value) for key, nested_value in value.items()
        }
    if not isinstance(value, str):
        return value
    try:
        return Template(value).substitute(os.environ)
    except KeyError as error:
        raise ValueError(
            f"The configuration needs the environment variable {error.args[0]}"
        ) from None
