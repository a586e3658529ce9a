"""Deployment configuration for table sources and remote services. See `examples/site.toml`."""

import os
import re
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass, field, fields
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfwright.functions.naming import AssetLayout
from shelfwright.operators.remote import CallPolicy
from shelfwright.plans.catalog.eligibility import EXCLUDED_PUBLISHERS
from shelfwright.plans.labels.models import LabelModel, RemoteModel
from shelfwright.plans.learning.models import LearnedModel
from shelfwright.plans.marking.attempts import MarkingClient, MarkingSettings
from shelfwright.schemas import CATALOG_KEYS
from shelfwright.services.http import ConnectionConfig, HttpMarkingService, HttpModel
from shelfwright.services.offline import offline_marking, offline_model
from shelfwright.services.search import SearchClient
from shelfwright.sources import FileSource, JdbcSource, Source
from shelfwright.sources.search_index import SearchIndex

Section = dict[str, Any]


class ConfigError(ValueError):
    """Raised when a required setting is missing or a setting is not recognized."""


@dataclass(frozen=True, repr=False)
class Config(Source):
    """Parsed sections of a config file. With `offline`, stubs replace the remote services.

    Also acts as a table source: the catalog is read from `database` and the questions from
    `search_index` when those are configured, and everything else from `files`.
    """

    files: Section = field(default_factory=dict)
    database: Section = field(default_factory=dict)
    search_index: Section = field(default_factory=dict)
    model: Section = field(default_factory=dict)
    marking: Section = field(default_factory=dict)
    assets: Section = field(default_factory=dict)
    excluded_publishers: list[int] = field(
        default_factory=lambda: list(EXCLUDED_PUBLISHERS)
    )
    offline: bool = False

    @classmethod
    def load(cls, path: str) -> "Config":
        """Load a TOML file, expanding `${NAME}` environment variables in its values."""
        return _build_from_settings(
            cls,
            "the settings file",
            _expand_env_vars(tomllib.loads(Path(path).read_text("utf-8"))),
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table from its configured source."""
        return self._source_of(spark, table).read(spark, table)

    def read_keys(
        self, spark: SparkSession, table: str, keys: Sequence[int]
    ) -> DataFrame:
        """Read only the rows with the given keys from the table's source."""
        return self._source_of(spark, table).read_keys(spark, table, keys)

    def read_inventory(self, spark: SparkSession) -> DataFrame:
        """Read the book inventory from the source of the `questions` table."""
        return self._source_of(spark, "questions").read_inventory(spark)

    def _source_of(self, spark: SparkSession, table: str) -> Source:
        if self.database and table in CATALOG_KEYS:
            return _build_from_settings(JdbcSource, "[database]", self.database)
        if self.search_index and table == "questions":
            return self.live_index(spark)
        return self.file_source()

    def file_source(self) -> FileSource:
        """Build the file-based table source."""
        return _build_from_settings(FileSource, "[files]", self.files)

    def live_index(self, spark: SparkSession) -> SearchIndex:
        """Build the source for the live search index."""
        settings = dict(self.search_index)
        connection = ConnectionConfig(**_pop_settings(settings, "headers", "timeout"))
        index_options = _pop_settings(settings, "slices", "writers", "quarantine")
        client = _build_from_settings(
            SearchClient, "[search_index]", settings, connection=connection
        )
        return SearchIndex(spark, client, **index_options)

    def layout(self) -> AssetLayout:
        """Return the directory layout for book assets."""
        return _build_from_settings(AssetLayout, "[assets]", self.assets)

    def label_model(self, spark: SparkSession) -> LabelModel:
        """Load the trained model from the `saved` path if set, otherwise build the remote model."""
        if "saved" in self.model:
            return LearnedModel.load(spark, self.model["saved"])
        settings, policy, connection = _parse_service_config(
            self.model, RemoteModel.policy
        )
        if self.offline:
            return RemoteModel(offline_model, policy)
        return RemoteModel(
            _build_from_settings(HttpModel, "[model]", settings, connection=connection),
            policy,
        )

    def marker(self) -> MarkingClient:
        """Build the marking service client."""
        settings, policy, connection = _parse_service_config(
            self.marking, MarkingClient.policy
        )
        if not self.offline and "url_template" not in settings:
            raise ConfigError("[marking] needs a url_template")
        service = offline_marking if self.offline else HttpMarkingService(connection)
        return MarkingClient(
            service,
            _build_from_settings(MarkingSettings, "[marking]", settings),
            policy,
        )


def _parse_service_config(
    section: Section, default: CallPolicy
) -> tuple[Section, CallPolicy, ConnectionConfig]:
    settings = dict(section)
    overrides = _pop_settings(
        settings, *(policy_field.name for policy_field in fields(CallPolicy))
    )
    policy = CallPolicy(**(vars(default) | overrides))
    return (
        settings,
        policy,
        ConnectionConfig(settings.pop("headers", {}), policy.timeout),
    )


def _pop_settings(settings: Section, *names: str) -> Section:
    return {name: settings.pop(name) for name in names if name in settings}


def _build_from_settings(
    target_cls: type, section_name: str, settings: Section, **kwargs
):
    try:
        return target_cls(**settings, **kwargs)
    except TypeError as error:
        raise ConfigError(f"check {section_name}: {error}") from None


def _expand_env_vars(value):
    if isinstance(value, dict):
        return {
            name: _expand_env_vars(nested_value) for name, nested_value in value.items()
        }
    if not isinstance(value, str):
        return value
    try:
        return re.sub(r"\$\{(\w+)\}", lambda match: os.environ[match[1]], value)
    except KeyError as error:
        raise ConfigError(f"the environment variable {error} is not set") from None
