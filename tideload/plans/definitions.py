"""Load job definitions from YAML or JSON files with a `pipelines` mapping of job names to settings."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Mapping
from pathlib import Path
from typing import Any

from tideload.errors import InvalidJob
from tideload.plans.job import Job, RunOptions, Source, Target, require_known_settings

try:
    import yaml
except ImportError:
    yaml = None

JOBS_KEY = "pipelines"

# Patterns for environment variable placeholders and for passwords that do not use one.
_PLACEHOLDER = re.compile(r"(?:__ENV|SECRET):([A-Z0-9_]+)")
_PLAINTEXT_PASSWORD = re.compile(
    r"\b(?i:password|pwd)\s*=(?![\s']*(?:__ENV|SECRET):)|://[^/:@\s]+:(?!__ENV:|SECRET:)[^/@\s]+@"
)

# Settings that are accepted but ignored: resources are configured on the Spark session,
# and databases do not need an alias.
_SESSION_OPTIONS = ("threads", "memory_limit")
_ALIAS = ("name",)


def job_from_settings(name: str, settings: Mapping[str, Any]) -> Job:
    """Build a job from nested mappings, resolving `__ENV:NAME` and `SECRET:NAME` from the environment."""
    try:
        return _job(name, resolve_placeholders(settings))
    except InvalidJob as error:
        raise InvalidJob(f"Job {name!r}: {error}") from None


def read_definitions(path: str | Path) -> dict[str, Any]:
    """Read each job's settings from a file, leaving placeholders unresolved."""
    document = _read_document(Path(path))
    definitions = document.get(JOBS_KEY) if isinstance(document, Mapping) else None
    if not isinstance(definitions, Mapping):
        raise InvalidJob(f"{path} has no {JOBS_KEY!r} mapping")
    _reject_plaintext_passwords(definitions)
    return dict(definitions)


def resolve_job(definitions: Mapping[str, Any], name: str) -> Job:
    """Build the named job from `definitions`. Only that job's environment variables need to be set."""
    if name not in definitions:
        raise InvalidJob(
            f"Unknown job {name!r}; the defined jobs are {', '.join(definitions) or 'none'}"
        )
    return job_from_settings(name, definitions[name])


def load_job(path: str | Path, name: str) -> Job:
    """Load the named job from a definitions file."""
    return resolve_job(read_definitions(path), name)


def load_jobs(path: str | Path) -> dict[str, Job]:
    """Load all jobs from a definitions file, keyed by name."""
    return {
        name: job_from_settings(name, settings)
        for name, settings in read_definitions(path).items()
    }


def _read_document(path: Path) -> Any:
    text = path.read_text(encoding="utf-8")
    if path.suffix == ".json":
        parser = json.loads
        syntax_error = json.JSONDecodeError
    elif yaml is None:
        raise InvalidJob(
            f"Reading {path} needs PyYAML; JSON definitions work without it"
        )
    else:
        parser = yaml.safe_load
        syntax_error = yaml.YAMLError
    try:
        return parser(text)
    except syntax_error as error:
        raise InvalidJob(f"{path} cannot be parsed: {error}") from None


def _reject_plaintext_passwords(definitions: Mapping[str, Any]) -> None:
    def find_conns(settings: Any) -> list[str]:
        if not isinstance(settings, Mapping):
            return []
        return [
            str(settings.get("conn", "")),
            *(conn for nested in settings.values() for conn in find_conns(nested)),
        ]

    for name, settings in definitions.items():
        if any(map(_PLAINTEXT_PASSWORD.search, find_conns(settings))):
            raise InvalidJob(
                f"Job {name!r} holds a password in plain text; write __ENV:NAME or SECRET:NAME"
            )


def resolve_placeholders(value: Any) -> Any:
    """Substitute environment variables for the placeholders in a setting or nested mapping of settings."""

    def get_env_value(placeholder: re.Match) -> str:
        if not os.environ.get(placeholder[1]):
            raise InvalidJob(f"Environment variable {placeholder[1]} is not set")
        return os.environ[placeholder[1]]

    if isinstance(value, Mapping):
        return {key: resolve_placeholders(nested) for key, nested in value.items()}
    return _PLACEHOLDER.sub(get_env_value, value) if isinstance(value, str) else value


def _job(name: str, settings: Any) -> Job:
    sections = _validate_settings(Job, settings)
    options = RunOptions(
        **_validate_settings(
            RunOptions, sections.get("options") or {}, _SESSION_OPTIONS
        )
    )
    target = Target(
        **{"type": None, **_validate_settings(Target, sections.get("target"), _ALIAS)}
    )
    return Job(name, _build_source(sections.get("source")), target, options)


def _build_source(settings: Any) -> Source:
    source_settings = _validate_settings(Source, settings, _ALIAS)
    inputs = {
        name: _build_source(nested)
        for name, nested in source_settings.pop("inputs", {}).items()
    }
    return Source(**{"type": None, **source_settings}, inputs=inputs)


def _validate_settings(
    settings_class: type, settings: Any, ignored_keys: tuple[str, ...] = ()
) -> dict[str, Any]:
    if not isinstance(settings, Mapping):
        raise InvalidJob(
            f"{settings_class.__name__} settings are missing or not a mapping"
        )
    filtered_settings = {
        key: value
        for key, value in settings.items()
        if key not in ignored_keys and value is not None
    }
    require_known_settings(settings_class, filtered_settings)
    return filtered_settings
