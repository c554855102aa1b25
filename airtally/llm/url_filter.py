"""URL allowlist and blocklist filtering using a trie of reversed host labels and path segments."""

import re
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    pandas_udf,
    regexp_extract,
    translate,
    when,
)

from airtally.llm.corpus import Corpus
from airtally.llm.staging import stage

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HOST_CLEANUP_PATTERN = re.compile(r"^.*@|\.?:[0-9]*\Z|\.\Z", re.DOTALL)
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_VERDICTS = ("allow", "block")

# The fields are in order of precedence, and "block" sorts after "allow".
_MATCH_SCHEMA = (
    "struct<as_written: boolean, length: int, verdict: string, rule: string>"
)

# Each trie node is a dict of its children. These sentinel keys cannot collide with a label or
# segment. They hold a host node's path trie and a path node's rules, keyed by next-segment prefix.
_PATHS, _RULES = 0, 1


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for a host and its subdomains, scoped to a ``path`` prefix."""

    verdict: str
    host: str
    path: str = ""


def filter_urls(
    pages: DataFrame,
    rules: Iterable[Rule],
    default: str = "allow",
    rules_per_trie: int = 250_000,
    url_col: str = "url",
) -> DataFrame:
    """Classify each URL by its longest matching rule. Block rules take precedence on ties.

    The host extends from the first ``://`` to the next ``/``, ``?``, ``#`` or the end of the URL,
    with A-Z lowercased. The path extends from there to ``?``, ``#`` or the end. If no rule matches
    the host as written, it is retried without user info, port and trailing dot, so these cannot be
    used to bypass a block. If there is still no match, the verdict is ``default``.

    The trie is broadcast, so there is no shuffle and host skew does not matter. It holds at most
    ``rules_per_trie`` rules of about 1 KB each; larger rule sets are applied in multiple passes.

    Returns every row, including duplicates, with ``host``, ``path``, ``rule`` (host and path of
    the rule matching the host as written, otherwise null) and ``verdict``. Null URLs and URLs
    without ``://`` get an empty host and path. Other columns pass through unless they collide with
    an output column.
    """
    if default not in _VERDICTS:
        raise ValueError("default must be allow or block")
    corpus = Corpus.of(pages, url=url_col)
    url = coalesce("url", lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), _UPPER_CASE, _UPPER_CASE.lower()
    )
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    df = corpus.rows.withColumns(
        {"host": host, "path": path, "best": lit(None).cast(_MATCH_SCHEMA)}
    )
    for batch_index, rule_batch in enumerate(batched(rules, rules_per_trie)):
        df = _with_best_match(stage(df) if batch_index else df, _build_trie(rule_batch))
    return corpus.result(
        df,
        {
            "host": col("host"),
            "path": col("path"),
            "rule": when(col("best.as_written"), col("best.rule")),
            "verdict": coalesce("best.verdict", lit(default)),
        },
    )


def _with_best_match(df: DataFrame, trie: dict) -> DataFrame:
    broadcast_trie = df.sparkSession.sparkContext.broadcast(trie)

    @pandas_udf(_MATCH_SCHEMA)
    def match(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        matches = [
            _find_best_match(broadcast_trie.value, host, path)
            for host, path in zip(hosts, paths)
        ]
        return pd.DataFrame(
            matches, columns=["as_written", "length", "verdict", "rule"]
        )

    return df.withColumn("best", greatest("best", match("host", "path")))


def _build_trie(rules: Iterable[Rule]) -> dict:
    root: dict = {}
    for verdict, host, path in rules:
        if verdict not in _VERDICTS or not host or path[:1] not in ("", "/"):
            raise ValueError(f"not a usable rule: {verdict} {host} {path}")
        host = host.encode().lower().decode()
        *segments, prefix = path.split("/")
        node = root
        for key in (*reversed(host.split(".")), _PATHS, *segments, _RULES):
            node = node.setdefault(key, {})
        entry = (len(host + path), verdict, host + path)
        node[prefix] = max(entry, node.get(prefix, entry))
    return root


def _find_best_match(
    trie: dict, host: str, path: str
) -> tuple[bool, int, str | None, str | None]:
    if best_match := max(_iter_matching_rules(trie, host, path), default=None):
        return True, *best_match
    normalized_host = _HOST_CLEANUP_PATTERN.sub("", host)
    return False, *max(
        _iter_matching_rules(trie, normalized_host, path), default=(0, None, None)
    )


def _iter_matching_rules(
    trie: dict, host: str, path: str
) -> Iterator[tuple[int, str, str]]:
    segments = path.split("/")
    host_node = trie
    for label in reversed(host.split(".")):
        if (host_node := host_node.get(label)) is None:
            return
        path_node = host_node.get(_PATHS)
        for segment in segments:
            if path_node is None:
                break
            rules = path_node.get(_RULES, {})
            yield from (
                entry for prefix, entry in rules.items() if segment.startswith(prefix)
            )
            path_node = path_node.get(segment)
