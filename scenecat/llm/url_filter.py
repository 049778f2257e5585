"""Classify URLs against allow and block lists, using a Bloom filter cascade instead of a join.

Level 0 holds the listed keys. Level 1 holds the corpus keys that are false positives of level 0,
level 2 the listed keys that are false positives of level 1, and so on until a level has none. The
cascade is then exact for every key in that corpus (Larisch et al., *CRLite*, 2017). Its size grows
linearly with the lists and only logarithmically with the corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    arrow_udf,
    coalesce,
    concat,
    explode,
    expr,
    length,
    lit,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from scenecat.llm.arrays import list_sums, sizes_to_offsets
from scenecat.llm.bloom import BloomFilter
from scenecat.session import materialize

# Every task holds the whole cascade in memory, so lists that need more than this are rejected.
MAX_CASCADE_BYTES = 256 << 20

_DEEPER_ERROR_RATE = 1 / 128
_SPARK_HASH_SEED = 42
_LOWER_ASCII = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# One-character key prefixes that identify which list a key is looked up in.
_ALLOW_RULE = "+"
_BLOCK_RULE = "-"
_BLOCKED_HOST = "!"


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filter cascade with exact membership tests for keys in the universe it was built on."""

    levels: Sequence[BloomFilter]

    @classmethod
    def build(cls, listed_keys: DataFrame, universe: DataFrame) -> "BloomCascade":
        """Build a cascade separating ``listed_keys.key`` from other strings in ``universe.key``."""
        included = materialize(listed_keys.distinct())
        excluded = universe
        universe_size = universe.agg(approx_count_distinct("key")).first()[0]
        levels = []
        while count := included.count():
            depth = len(levels)
            # Size the first level to give about as many false positives as there are listed keys.
            error_rate = (
                _DEEPER_ERROR_RATE if depth else count / max(universe_size, 2 * count)
            )
            hashes = included.select(xxhash64(concat(lit(f"{depth}:"), "key")))
            levels.append(BloomFilter.of(hashes, count, error_rate))
            if sum(level.words.nbytes for level in levels) > MAX_CASCADE_BYTES:
                raise ValueError(
                    "the lists are too long for one cascade; apply them in parts"
                )
            positives = _filter_keys_by_level(excluded, levels[-1], depth)
            included, excluded = (
                materialize(positives if depth else positives.subtract(included)),
                included,
            )
        return cls(levels)

    def members(self, keys: Column) -> Column:
        """Filter an array column of keys down to the listed ones."""

        def filter_members(key_lists: pa.Array) -> pa.Array:
            flat_keys = key_lists.flatten()
            dict_encoded = flat_keys.dictionary_encode()
            is_member = self._contains(dict_encoded.dictionary)[
                dict_encoded.indices.to_numpy()
            ]
            sizes = list_sums(
                is_member, sizes_to_offsets(key_lists.value_lengths().to_numpy())
            )
            return pa.ListArray.from_arrays(
                sizes_to_offsets(sizes), flat_keys.filter(is_member)
            )

        return arrow_udf(filter_members, "array<string>")(keys)

    def _contains(self, keys: pa.Array) -> np.ndarray:
        """Return a mask of listed keys: those passing an odd number of levels before any miss."""
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for depth, level in enumerate(self.levels):
            candidates = candidates[
                level.passing(_salted_hashes(keys.take(candidates), depth))
            ]
            is_member[candidates] = depth % 2 == 0
        return is_member


def classify_urls(
    pages: DataFrame, rules: DataFrame, blocked_hosts: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row, based on its ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and
    all subdomains if its path is a prefix of the URL's path. The longest rule wins; on a tie, block
    wins. A URL with no matching rule is blocked if its host is in ``blocked_hosts.host`` or is a
    subdomain of one that is.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased. A null URL,
    or one without ``://``, has an empty host and path and is allowed. List entries without a host
    or a known verdict are ignored, and a null path is treated as empty. Duplicate rows get the same
    result, existing columns with the four new names are overwritten, and empty input gives empty
    output.
    """
    entries = _union_rule_lists(rules, blocked_hosts)
    url = "coalesce(string(url), '')"
    parsed = pages.withColumns(
        {
            "host": expr(_LOWER_ASCII.format(f"regexp_extract({url}, '://([^/?#]*)')")),
            "path": expr(f"regexp_extract({url}, '://[^/?#]*([^?#]*)')"),
        }
    )
    keys = _build_lookup_keys(entries)
    cascade = BloomCascade.build(
        entries.select(concat("list", "host", "path").alias("key")),
        parsed.select(explode(keys).alias("key")),
    )
    matches = cascade.members(keys)
    matching_rules = F.filter(matches, lambda key: ~key.startswith(_BLOCKED_HOST))
    best_rule = array_max(transform(matching_rules, _rule_precedence))["key"]
    is_blocked = coalesce(best_rule.startswith(_BLOCK_RULE), size(matches) > 0)
    return parsed.withColumns(
        {
            "rule": substr(best_rule, lit(2)),
            "verdict": when(is_blocked, "block").otherwise("allow"),
        }
    )


def _union_rule_lists(rules: DataFrame, blocked_hosts: DataFrame | None) -> DataFrame:
    """Union the rules and blocked hosts into one DataFrame of ``list``, ``host`` and ``path``."""
    prefix_expr = f"CASE verdict WHEN 'allow' THEN '{_ALLOW_RULE}' WHEN 'block' THEN '{_BLOCK_RULE}' END"
    entries = rules.selectExpr(
        f"{prefix_expr} AS list", "host", "coalesce(path, '') AS path"
    )
    if blocked_hosts is not None:
        entries = entries.union(
            blocked_hosts.select(lit(_BLOCKED_HOST), "host", lit(""))
        )
    valid_entries = entries.where("list IS NOT NULL AND host != ''")
    return valid_entries.withColumn("host", expr(_LOWER_ASCII.format("host")))


def _build_lookup_keys(entries: DataFrame) -> Column:
    """Build a URL's candidate lookup keys by truncating its host and path to each entry's shape.

    A shape is a host label count and a path length, so even long lists have few distinct shapes.
    """
    shapes = entries.selectExpr(
        "list", "size(split(host, '[.]'))", "length(path)"
    ).distinct()
    key_exprs = (
        f"concat('{prefix}', substring_index(host, '.', {-num_labels}), left(path, {path_length}))"
        for prefix, num_labels, path_length in sorted(shapes.collect())
    )
    return expr(f"array({', '.join(key_exprs)})").cast("array<string>")


def _rule_precedence(key: Column) -> Column:
    return struct(length(key), key.startswith(_BLOCK_RULE), key.alias("key"))


def _filter_keys_by_level(keys: DataFrame, level: BloomFilter, depth: int) -> DataFrame:
    """Return the keys that pass a level's Bloom filter, deduplicated within each batch."""

    def filter_batches(batches):
        for batch in batches:
            distinct_keys = batch["key"].unique()
            positives = distinct_keys.take(
                level.passing(_salted_hashes(distinct_keys, depth))
            )
            yield pa.record_batch({"key": positives})

    return keys.mapInArrow(filter_batches, "key string")


def _salted_hashes(keys: pa.Array, depth: int) -> np.ndarray:
    """Hash keys as Spark's ``xxhash64`` does, salted by depth so that levels are independent."""
    salt = b"%d:" % depth
    encoded = keys.cast(pa.large_binary()).to_pylist()
    hashes = (xxhash.xxh64_intdigest(salt + key, _SPARK_HASH_SEED) for key in encoded)
    return np.fromiter(hashes, np.uint64, len(keys))
