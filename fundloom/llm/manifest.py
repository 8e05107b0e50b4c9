"""Build a Merkle manifest: a root hash for a whole dataset and an inclusion proof for each row.

All hashes are SHA-256 of the concatenated inputs in lowercase hex, and digests are hashed as hex
strings. A row's leaf is the hash of its fields. Each group's leaves are sorted by key, and every
``arity`` consecutive nodes (including a shorter final run) are hashed into a parent until one node
remains: the group's subroot. The subroots are combined into the root in the same way.

Trees are partitioned into superblocks, which are subtrees of bounded height. In the bottom-up pass,
each superblock emits only its top node. In the top-down pass, its nodes are cogrouped with the
proof of that top node, and one UDF call rebuilds the subtree, extends the proofs and folds them.
This spreads a group of any size over many tasks and avoids joining the leaves once per level.
"""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from fundloom.functions.columns import ColumnOrName
from fundloom.llm.frames import with_running_total
from fundloom.operators.keys import first_per_key, lookup_join
from fundloom.sources.files import materialize, temporary_scratch

# Each proof step concatenates sibling digests, with this placeholder for the node being proved.
SELF_PLACEHOLDER = "*"


@dataclass(frozen=True)
class MerkleConfig:
    """The columns to hash, sort by and group by, and the tree arity and superblock height."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    group: str = "lang"
    arity: int = 2
    superblock_levels: int = 10

    def __post_init__(self):
        if self.arity < 2 or self.superblock_levels < 1:
            raise ValueError(
                "a tree needs an arity of at least 2 and a level in each superblock"
            )

    @property
    def superblock_nodes(self) -> int:
        """The number of bottom-level nodes in a full superblock, which bounds each UDF's input."""
        return self.arity**self.superblock_levels


def build_merkle_manifest(
    df: DataFrame,
    config: MerkleConfig = MerkleConfig(),
    presented: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the key, leaf, subroot, root, ``proof``, folded_root and verified flag for each row.

    Proof steps are ordered from leaf to root. ``folded_root`` is recomputed from the row's leaf and
    proof, and ``verified`` is true if it matches the root. For an audit, ``presented`` maps fields
    to columns holding untrusted values, which are used instead for that recomputation.

    Null hashes differently from an empty string, and texts are hashed in full. Null keys and groups
    sort first, groups sort by their UTF-8 bytes, and ties on the key are broken by leaf digest.
    Duplicate rows each get a leaf. A single leaf is its own root and has an empty proof. Other
    columns are ignored, and empty input gives empty output.
    """
    leaves = df.select(
        F.col(config.key).alias("key"),
        F.col(config.group).cast("string").alias("branch"),
        leaf_digest(config.fields).alias("digest"),
        _leaf_digest_if_changed(config.fields, presented or {}).alias("presented"),
    )
    group_tiers, subroots = _build_tiers(
        _with_branch_position(leaves, ["key", "digest", "presented"]), config
    )
    subroot_leaves = subroots.select(
        F.col("branch").alias("key"), F.lit("").alias("branch"), "digest"
    )
    root_tiers, root = _build_tiers(
        _with_branch_position(subroot_leaves, ["key"]), config
    )

    first_block = F.lit(0).cast("long").alias("block")
    parent_proofs = root.select(
        "branch", first_block, F.array().cast("array<string>").alias("proof"), "digest"
    )
    parent_proofs = _descend(
        root_tiers, parent_proofs.withColumnRenamed("digest", "root"), config
    )
    parent_proofs = parent_proofs.select(
        F.col("key").alias("branch"), first_block, "proof", "root", "digest"
    )
    leaf_proofs = _descend(
        group_tiers, parent_proofs.withColumnRenamed("digest", "subroot"), config
    )
    return leaf_proofs.select(
        F.col("key").cast(df.schema[config.key].dataType).alias(config.key),
        F.col("digest").alias("leaf"),
        *("subroot", "root", "proof", "folded_root"),
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def verify_rows(
    df: DataFrame, manifest: DataFrame, root: str, config: MerkleConfig = MerkleConfig()
) -> DataFrame:
    """Return each row's key, leaf and whether its manifest proof verifies against a trusted root.

    ``df`` may be any subset of the dataset. Rows are hashed as in ``build_merkle_manifest``.
    """
    proofs = first_per_key(manifest.select("leaf", "proof"), ["leaf"], ["leaf"])
    leaves = df.select(config.key, leaf_digest(config.fields).alias("leaf"))
    folded_root = F.aggregate(
        "proof",
        "leaf",
        lambda node, step: F.sha2(F.replace(step, F.lit(SELF_PLACEHOLDER), node), 256),
    )
    verified = folded_root.eqNullSafe(root).alias("verified")
    return lookup_join(leaves, proofs, ["leaf"]).select(config.key, "leaf", verified)


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash the columns, encoding each as ``-`` if null, else as ``<UTF-8 byte length>:<text>``."""
    texts = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def proof_digest(proof: ColumnOrName) -> Column:
    """Hash all sibling digests in a proof, ordered from leaf to root and from left to right."""
    return F.sha2(F.replace(F.array_join(proof, ""), F.lit(SELF_PLACEHOLDER)), 256)


def _leaf_digest_if_changed(
    fields: Sequence[str], presented: Mapping[str, str]
) -> Column:
    """Return the leaf digest of the presented values, or null if they match the original row."""
    is_changed = F.lit(False)
    for field, presented_col in presented.items():
        is_changed |= (
            ~F.col(field).cast("string").eqNullSafe(F.col(presented_col).cast("string"))
        )
    return F.when(
        is_changed, leaf_digest([presented.get(field, field) for field in fields])
    )


def _with_branch_position(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each node's ``position`` in its branch. Cast the key to string so pandas preserves it."""
    with temporary_scratch():
        numbered = with_running_total(
            materialize(nodes, "nodes"), "n", F.lit(1), ["branch"], order_by
        )
        new_columns = {"position": F.col("n") - 1, "key": F.col("key").cast("string")}
        return materialize(
            numbered.withColumns(new_columns).drop("n"), "tier", lasting=True
        )


def _build_tiers(
    nodes: DataFrame, config: MerkleConfig
) -> tuple[list[DataFrame], DataFrame]:
    """Return the bottom nodes of each superblock tier, lowest first, and each branch's root."""

    def compute_top_node(group_key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        block = group_key[1]
        digests = pdf.sort_values("position")["digest"].tolist()
        top_level = _build_levels(digests, block, config)[-1]
        return pd.DataFrame(
            {"branch": pdf["branch"].iloc[0], "position": block, "digest": top_level}
        )

    tiers = []
    max_position = nodes.agg(F.max("position")).first()[0]
    while max_position or not tiers:
        tiers.append(nodes)
        projected = nodes.select("branch", "position", "digest")
        top_nodes = _group_by_superblock(projected, config).applyInPandas(
            compute_top_node, projected.schema
        )
        nodes = materialize(top_nodes, "tier")
        max_position = (max_position or 0) // config.superblock_nodes
    return tiers, nodes


def _descend(
    tiers: Sequence[DataFrame], parent_proofs: DataFrame, config: MerkleConfig
) -> DataFrame:
    """Extend each branch root's proof down the tiers and return the lowest nodes with proofs."""
    inherited_cols = parent_proofs.drop("branch", "block", "proof").columns

    def attach_proofs(nodes: pd.DataFrame, parent: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("position")
        parent = parent.iloc[0]
        levels = _build_levels(nodes["digest"].tolist(), parent["block"], config)
        top_proof = parent["proof"]
        nodes = nodes.assign(
            proof=_build_proofs(levels, list(top_proof), config.arity),
            **parent[inherited_cols],
        )
        if "presented" in nodes:
            leaves = nodes["presented"].where(
                nodes["presented"].notna(), nodes["digest"]
            )
            nodes["folded_root"] = list(map(_fold_proof, leaves, nodes["proof"]))
        return nodes

    for tier in reversed(tiers):
        added_cols = [
            *inherited_cols,
            *(["folded_root"] if "presented" in tier.columns else []),
        ]
        schema = [
            tier.schema.toDDL(),
            "proof array<string>",
            *(f"{name} string" for name in added_cols),
        ]
        cogrouped = _group_by_superblock(tier, config).cogroup(
            parent_proofs.groupBy("branch", "block")
        )
        tier_proofs = cogrouped.applyInPandas(attach_proofs, ", ".join(schema))
        parent_proofs = tier_proofs.select(
            "branch", F.col("position").alias("block"), "proof", *inherited_cols
        )
    return tier_proofs


def _group_by_superblock(nodes: DataFrame, config: MerkleConfig) -> GroupedData:
    return nodes.groupBy("branch", F.expr(f"position div {config.superblock_nodes}"))


def _build_levels(
    digests: list[str], block: int, config: MerkleConfig
) -> list[list[str]]:
    """Build a superblock's levels bottom-up, ending with a single node.

    If the first superblock is not full, it is the entire tree and stops as soon as one node remains.
    Every other superblock must reach the same height as its full neighbours.
    """
    levels = [digests]
    while len(levels[-1]) > 1 or block and len(levels) <= config.superblock_levels:
        nodes, starts = levels[-1], range(0, len(levels[-1]), config.arity)
        levels.append(
            [
                _sha256_hex("".join(nodes[start : start + config.arity]))
                for start in starts
            ]
        )
    return levels


def _build_proofs(
    levels: list[list[str]], top_proof: list[str], arity: int
) -> list[list[str]]:
    """Build the proof of each bottom-level node from the proof of the top node."""
    proofs = [top_proof]
    for nodes in reversed(levels[:-1]):
        sibling_groups = (
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        )
        proofs = [
            [
                "".join((*siblings[:index], SELF_PLACEHOLDER, *siblings[index + 1 :])),
                *parent_proof,
            ]
            for siblings, parent_proof in zip(sibling_groups, proofs)
            for index in range(len(siblings))
        ]
    return proofs


def _fold_proof(node: str, proof: Sequence[str]) -> str:
    for step in proof:
        node = _sha256_hex(step.replace(SELF_PLACEHOLDER, node))
    return node


def _sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
