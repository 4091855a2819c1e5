"""Migration profiles and the target column contract, read from their configuration tables.

A profile is the set of rename, drop and keep rules of one migration variant:

* ``script``: renames only; the writer later projects onto the target contract.
* ``final``: also drops ``storageAttributes`` from every document and keeps unlisted attributes.
* ``final_keep``: a keep list of document members.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from kvshift.sources.tables import collect_config

# Where the rules of scope "results" apply: each document map of the results list.
DOCUMENT_PATH = "l[].m"
RESULTS_COLUMN = "results"


@dataclass(frozen=True)
class Profile:
    name: str
    top_renames: dict[str, str] = field(default_factory=dict)
    document_renames: dict[str, str] = field(default_factory=dict)
    document_drops: tuple[str, ...] = ()
    document_keeps: tuple[str, ...] = ()
    keep_unlisted: bool = True


@dataclass(frozen=True)
class TargetContract:
    """Target top-level columns: mandatory ones in order, then optional ones with their null bits."""

    mandatory: tuple[str, ...]
    optional: tuple[tuple[str, int], ...]

    @property
    def columns(self) -> list[str]:
        return list(self.mandatory) + [c for c, _ in self.optional]


def load_profile(rules: DataFrame, name: str) -> Profile:
    """Build a profile from the rows of a rules table (rule_id, profile, scope, action, old, new)."""
    rows = sorted(
        (r for r in collect_config(rules.filter(rules.profile == name)) if r["profile"] == name),
        key=lambda r: r["rule_id"],
    )
    top, docs, drops, keeps = {}, {}, [], []
    for r in rows:
        target = top if r["scope"] == "top" else docs
        if r["action"] == "rename":
            if r["old_name"] in target:
                raise ValueError(f"two rename rules for {r['old_name']} in profile {name}")
            target[r["old_name"]] = r["new_name"]
        elif r["action"] == "drop" and r["scope"] == "results":
            drops.append(r["old_name"])
        elif r["action"] == "keep" and r["scope"] == "results":
            keeps.append(r["old_name"])
        else:
            raise ValueError(f"unsupported rule {r['rule_id']}: {r['scope']} {r['action']}")
    return Profile(
        name=name,
        top_renames=top,
        document_renames=docs,
        document_drops=tuple(drops),
        document_keeps=tuple(keeps),
        keep_unlisted=name != "script",
    )


def load_contract(target_columns: DataFrame) -> TargetContract:
    rows = sorted(collect_config(target_columns), key=lambda r: r["position"])
    mandatory = tuple(r["column_name"] for r in rows if r["role"] == "mandatory")
    optional = tuple((r["column_name"], int(r["null_bit"])) for r in rows if r["role"] == "optional")
    return TargetContract(mandatory=mandatory, optional=optional)
