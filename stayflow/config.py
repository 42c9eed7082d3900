"""TOML deployment configuration: output targets, feeds to load, extra validation rules and Spark settings.

``examples/rentals.toml`` shows every section. Unknown names raise an error instead of being silently ignored.
"""

import tomllib
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from pathlib import Path

from stayflow.feeds import FEEDS, Feed
from stayflow.operators.rules import Rule
from stayflow.targets import FOLDERS, Connector, Targets

TARGET_SETTINGS = ("root", *FOLDERS, "database")


@dataclass(frozen=True)
class Config:
    """Parsed deployment configuration. ``places`` holds the configured ``TARGET_SETTINGS`` values."""

    places: Mapping[str, str] = field(default_factory=dict)
    connector: Connector | None = None
    feeds: tuple[Feed, ...] = FEEDS
    spark_settings: Mapping[str, str] = field(default_factory=dict)

    def targets(self, **overrides: str) -> Targets | None:
        """Build the targets, giving ``overrides`` precedence over the config file. Return None if neither sets any."""
        target_settings = {**self.places, **overrides}
        if not target_settings:
            return None
        if "root" in target_settings:
            return Targets.under(**target_settings, connector=self.connector)
        missing = [name for name in FOLDERS if name not in target_settings]
        if missing:
            raise ValueError(
                f"the targets need a root, or else also: {', '.join(missing)}"
            )
        return Targets(**target_settings, connector=self.connector)

    def feed(self, name: str) -> Feed:
        feeds_by_name = {feed.name: feed for feed in self.feeds}
        _validate_names("feed", [name], feeds_by_name)
        return feeds_by_name[name]


def read_config(path: str | Path) -> Config:
    sections = tomllib.loads(Path(path).read_text("utf-8"))
    _validate_names("section", sections, ("targets", "connector", "feeds", "spark"))
    _validate_names("target", sections.get("targets", {}), TARGET_SETTINGS)
    return Config(
        places=sections.get("targets", {}),
        connector=(
            _connector(sections["connector"]) if "connector" in sections else None
        ),
        feeds=tuple(
            _build_feed(name, settings)
            for name, settings in sections.get("feeds", {}).items()
        )
        or FEEDS,
        spark_settings=sections.get("spark", {}),
    )


def _connector(settings: Mapping) -> Connector:
    if settings.keys() != {"source", "options"}:
        raise ValueError("a connector has a source and options, and nothing else")
    return Connector(**settings)


def _build_feed(name: str, settings: Mapping) -> Feed:
    _validate_names(f"setting of {name}", settings, ("rules",))
    feed = Config().feed(name)
    extra_rules = (
        Rule(rule_name, violation)
        for rule_name, violation in settings.get("rules", {}).items()
    )
    return replace(feed, rules=(*feed.rules, *extra_rules))


def _validate_names(
    kind: str, names: Collection[str], allowed_names: Collection[str]
) -> None:
    for name in names:
        if name not in allowed_names:
            raise ValueError(
                f"unknown {kind} {name!r}; choose from {', '.join(allowed_names)}"
            )
