"""Job settings: one validated object in place of a loose configuration map.

Unknown keys are rejected, so a misspelt table or collection name fails the
job at start-up instead of sending output somewhere else.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from typing import Any

# The four configured outputs of the stream job, by name.
OUTPUTS = ("mongodb_raw", "mongodb_aggregated", "cassandra_detail", "cassandra_aggregated")


@dataclass(frozen=True)
class Settings:
    # Topic and source.
    topic: str = "users"
    source_format: str = "files"  # "files" (landed topic layout) or "kafka"
    bootstrap_servers: str = "localhost:9092"
    starting_offsets: str = "earliest"
    max_offsets_per_trigger: int | None = None
    min_partitions: int | None = None  # parallel reads of the topic, at least
    max_files_per_trigger: int | None = None
    # Publishing.
    acks: str = "all"
    retries: int = 3
    # Document store.
    documents_format: str = "files"  # "files" or "mongodb"
    mongodb_uri: str | None = None
    database: str = "admin"
    collections: Mapping[str, str] = field(default_factory=lambda: {"raw": "users", "aggregated": "aggregated_data"})
    # Table store.
    tables_format: str = "files"  # "files" or "cassandra"
    cassandra_host: str = "127.0.0.1"
    cassandra_port: str = "9042"
    keyspace: str = "random_user_keyspace"
    detail_table: str = "user_detail"
    summary_table: str = "user_by_country"
    # Where file-backed outputs and checkpoints live; None means a folder
    # under the session's spark.checkpoint.dir.
    output_root: str | None = None
    checkpoint_paths: Mapping[str, str] = field(default_factory=dict)
    # Behaviour.
    outputs: tuple[str, ...] = OUTPUTS
    keep_password: bool = False
    null_label: str = "__null__"

    @classmethod
    def from_dict(cls, d: Mapping[str, Any] | None = None) -> "Settings":
        d = dict(d or {})
        names = {f.name for f in fields(cls)}
        unknown = sorted(set(d) - names)
        if unknown:
            raise ValueError(f"unknown setting keys: {', '.join(unknown)}")
        s = cls(**d)
        s.validate()
        return s

    def with_(self, **kw: Any) -> "Settings":
        return Settings.from_dict({**{f.name: getattr(self, f.name) for f in fields(self)}, **kw})

    def validate(self) -> None:
        if self.source_format not in ("files", "kafka"):
            raise ValueError(f"source_format must be files or kafka, not {self.source_format}")
        if self.documents_format not in ("files", "mongodb"):
            raise ValueError(f"documents_format must be files or mongodb, not {self.documents_format}")
        if self.tables_format not in ("files", "cassandra"):
            raise ValueError(f"tables_format must be files or cassandra, not {self.tables_format}")
        bad = [o for o in self.outputs if o not in OUTPUTS]
        if bad:
            raise ValueError(f"unknown outputs: {', '.join(bad)}")
        bad = [k for k in self.checkpoint_paths if k not in OUTPUTS]
        if bad:
            raise ValueError(f"checkpoint paths for unknown outputs: {', '.join(bad)}")

    def collection(self, logical: str) -> str:
        """Collection for a logical name; an unmapped name is used as is."""
        return self.collections.get(logical, logical)


__all__ = ["OUTPUTS", "Settings", "replace"]
