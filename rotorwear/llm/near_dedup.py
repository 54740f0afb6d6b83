"""Near-duplicate clustering with MinHash LSH, sequential Bayesian pruning and exact Jaccard verification.

Buckets are never expanded into all their pairs. Texts with identical shingle sets are reduced to one representative.
Each bucket member is then compared with the bucket's anchor (its smallest ``doc_id``), which connects most clusters.
Only buckets that still span several components need cross-component comparisons. These run in block pairs, each of
which emits only the edges needed to connect its components. Both steps partition large buckets into bounded blocks,
so no candidate is dropped and task size is independent of bucket size.

Near-duplicates compress so well that file sizes are unreliable estimates. Texts and signatures are never broadcast.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from rotorwear.llm.components import connected_components
from rotorwear.llm.minhash import MinHash, set_digest
from rotorwear.llm.stages import (
    Scratch,
    hint_shuffle_join,
    store,
    aggregate_for_skew_join,
)
from rotorwear.llm.tasks import map_groups, map_slices
from rotorwear.llm.text import select_texts, document_struct

BLOCK_DOCUMENTS = 256

# A document takes one extra block slot per this many shingles, which also bounds the amount of text in a block.
_SHINGLES_PER_SLOT = 4096
_STAR_KEY = ["other", "block"]
_BLOCK_PAIR_KEY = ["bucket", "first_block", "second_block"]


def mark_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is kept. Null, empty
    and blank texts never match. Rows that share a ``doc_id`` are treated as one document with the edges of all its
    texts. Rows with a null ``doc_id`` have no component and are kept.
    """
    texts = select_texts(docs)
    with Scratch(docs.sparkSession) as scratch:
        signatures = scratch.store(_compute_signatures(texts, minhash))
        valid_signatures = signatures.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        exact_matches = valid_signatures.join(
            aggregate_for_skew_join(
                valid_signatures, ["digest"], F.min("doc_id").alias("other")
            ),
            "digest",
        )
        exact_matches = scratch.store(exact_matches.drop("digest"))
        representatives = exact_matches.filter("doc_id = other").drop("other")

        members = scratch.store(_assign_lsh_buckets(representatives, minhash))
        candidate_ids = members.select(
            explode(array("doc_id", "other")).alias("doc_id")
        ).distinct()
        candidate_texts = scratch.store(
            texts.join(
                hint_shuffle_join(candidate_ids), "doc_id", "left_semi"
            ).distinct()
        )

        star_blocks = _build_star_blocks(members, block_documents).join(
            hint_shuffle_join(representatives), "doc_id"
        )
        star_candidates = _find_star_candidates(star_blocks, minhash)
        star_edges = _verify_star_candidates(
            star_candidates.join(hint_shuffle_join(candidate_texts), "doc_id"), minhash
        )
        components = connected_components(
            exact_matches.select("doc_id", "other").unionByName(star_edges), scratch
        )

        block_pairs = _build_block_pairs(
            scratch.store(_with_components(members, components)),
            representatives,
            block_documents,
        )
        pair_candidates = scratch.store(
            _find_block_pair_candidates(block_pairs, minhash)
        )
        component_edges = scratch.store(
            _verify_block_pair_candidates(
                pair_candidates.join(hint_shuffle_join(candidate_texts), "doc_id"),
                minhash,
            )
        )
        if not component_edges.isEmpty():
            components = connected_components(
                components.unionByName(component_edges), scratch
            )

        marked = signatures.join(components, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            coalesce("other", "doc_id").alias("component_id"),
            isnull("other").alias("kept"),
        )
        return store(marked, "near-copies")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Drop near-duplicates, keeping the one ``doc_id`` per cluster chosen by :func:`mark_near_duplicates`."""
    duplicate_ids = (
        mark_near_duplicates(docs, minhash).filter("not kept").select("doc_id")
    )
    return (
        docs.select("doc_id", document_struct())
        .join(hint_shuffle_join(duplicate_ids), "doc_id", "left_anti")
        .select("document.*")
    )


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> list:
        shingle_sets = minhash.shingle_sets(batch["text"])
        signatures = [
            signature.tobytes() for signature in minhash.signatures(shingle_sets)
        ]
        return [
            batch["doc_id"],
            list(map(len, shingle_sets)),
            list(map(set_digest, shingle_sets)),
            signatures,
        ]

    return map_slices(
        texts,
        hash_batch,
        "doc_id long, n_shingles long, digest binary, signature binary",
    )


def _signature_matrix(signatures: list[bytes], minhash: MinHash) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint32).reshape(-1, minhash.n_hashes)


def _assign_lsh_buckets(representatives: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the non-anchor members of each LSH ``bucket``, with its anchor id (``other``) and ``size``."""
    band_bytes = 4 * minhash.band_rows
    band_keys = transform(
        sequence(lit(0), lit(minhash.n_bands - 1)),
        lambda band: xxhash64(
            band, substring("signature", band * band_bytes + 1, lit(band_bytes))
        ),
    )
    bucketed = representatives.select(
        "doc_id", "n_shingles", posexplode(band_keys).alias("band", "bucket")
    )
    anchors = aggregate_for_skew_join(
        bucketed, ["bucket"], F.min("doc_id").alias("other"), count("*").alias("size")
    )
    return bucketed.join(anchors.filter("size > 1"), "bucket").filter("doc_id > other")


def _build_star_blocks(members: DataFrame, block_documents: int) -> DataFrame:
    """Hash-partition the members of each anchor (``other``) into star blocks, adding the anchor to every ``block``.

    A heavily duplicated anchor is shuffled once per block, not once per duplicate. It has the smallest id in its block.
    """
    pairs = members.groupBy("doc_id", "other").agg(
        ceil(F.max("size") / block_documents).alias("n_blocks")
    )
    block = pmod(xxhash64("doc_id"), col("n_blocks")).alias("block")
    return pairs.select(
        "other", block, explode(array("doc_id", "other")).alias("doc_id")
    ).distinct()


def _find_star_candidates(star_blocks: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the documents in each star block that belong to an anchor-member pair passing the sequential test."""
    min_matches = minhash.least_matches()

    def prune_pairs(group: Iterator[dict]) -> Iterator[tuple]:
        rows = list(group)
        anchor_id, block = (rows[0][name] for name in _STAR_KEY)
        ids = np.array([row["doc_id"] for row in rows])
        signatures = _signature_matrix([row["signature"] for row in rows], minhash)
        pairs = np.array(
            list(
                product(
                    np.flatnonzero(ids == anchor_id), np.flatnonzero(ids != anchor_id)
                )
            )
        )
        for doc_id in np.unique(ids[minhash.survivors(signatures, pairs, min_matches)]):
            yield anchor_id, block, doc_id

    return map_groups(
        star_blocks.select(*_STAR_KEY, "doc_id", "signature"),
        _STAR_KEY,
        prune_pairs,
        "other long, block long, doc_id long",
    )


def _verify_star_candidates(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Verify edges to the anchor by exact Jaccard similarity, shingling it once per block and streaming the rest."""

    def verify_pairs(group: Iterator[dict]) -> Iterator[tuple]:
        anchor_sets = []
        for row in group:
            (shingles,) = minhash.shingle_sets(pa.array([row["text"]]))
            if row["doc_id"] == row["other"]:
                anchor_sets.append(shingles)
            elif any(
                minhash.are_similar(shingles, anchor_set) for anchor_set in anchor_sets
            ):
                yield row["doc_id"], row["other"]

    return map_groups(
        candidates, _STAR_KEY, verify_pairs, "doc_id long, other long", order=["doc_id"]
    )


def _with_components(members: DataFrame, components: DataFrame) -> DataFrame:
    n_slots = (1 + floor(col("n_shingles") / _SHINGLES_PER_SLOT)).alias("places")
    joined = members.drop("other").join(components, "doc_id", "left")
    return joined.select(
        "bucket",
        "band",
        "doc_id",
        coalesce("other", "doc_id").alias("component"),
        n_slots,
    )


def _build_block_pairs(
    members: DataFrame, representatives: DataFrame, block_documents: int
) -> DataFrame:
    """Partition multi-component buckets into blocks and replicate each signature to its block pairs.

    A bucket's largest component gets dedicated blocks, which are numbered last and never paired with each other.
    """

    def count_blocks(n_slots: Column) -> Column:
        return ceil(n_slots / block_documents)

    layouts = aggregate_for_skew_join(
        members.groupBy("bucket", "component").agg(F.sum("places").alias("places")),
        ["bucket"],
        F.max(struct("places", "component"))["component"].alias("largest"),
        count_blocks(F.max("places")).alias("inner_blocks"),
        count_blocks(F.sum("places") - F.max("places")).alias("outer_blocks"),
    )
    n_inner = col("inner_blocks")
    n_outer = col("outer_blocks")
    id_hash = xxhash64("doc_id")
    in_largest_component = col("component") == col("largest")
    block = when(in_largest_component, n_outer + pmod(id_hash, n_inner)).otherwise(
        pmod(id_hash, n_outer)
    )
    partner_blocks = sequence(
        lit(0), when(in_largest_component, n_outer).otherwise(n_outer + n_inner) - 1
    )
    return (
        members.join(layouts.filter(n_outer > 0), "bucket")
        .join(hint_shuffle_join(representatives), "doc_id")
        .select("*", block.alias("block"), explode(partner_blocks).alias("mate"))
        .withColumns(
            {
                "first_block": least("block", "mate"),
                "second_block": greatest("block", "mate"),
            }
        )
    )


def _find_block_pair_candidates(block_pairs: DataFrame, minhash: MinHash) -> DataFrame:
    """Run the sequential test in each block pair and return the documents in passing pairs, with their ``partners``."""
    min_matches = minhash.least_matches()

    def prune_pairs(group: Iterator[dict]) -> Iterator[tuple]:
        rows = list(group)
        group_key = [rows[0][name] for name in _BLOCK_PAIR_KEY]
        ids, components, blocks = (
            np.array([row[name] for row in rows])
            for name in ("doc_id", "component", "block")
        )
        signatures = _signature_matrix([row["signature"] for row in rows], minhash)

        pair_mask = (components[:, None] < components) & (
            (blocks[:, None] != blocks) | (group_key[1] == group_key[2])
        )
        # Compare each pair only in the first band where it collides.
        for keys in minhash.band_keys(signatures).T[: rows[0]["band"]]:
            pair_mask &= keys[:, None] != keys
        pairs = minhash.survivors(signatures, np.argwhere(pair_mask), min_matches)
        for idx in np.unique(pairs):
            yield *group_key, ids[idx], components[idx], ids[
                pairs[pairs[:, 0] == idx, 1]
            ]

    schema = "bucket long, first_block long, second_block long, doc_id long, component long, partners array<long>"
    return map_groups(
        block_pairs.select(
            *_BLOCK_PAIR_KEY, "band", "block", "doc_id", "component", "signature"
        ),
        _BLOCK_PAIR_KEY,
        prune_pairs,
        schema,
    )


def _verify_block_pair_candidates(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Return verified edges between components, skipping candidates already connected within the block pair."""

    def verify_pairs(group: Iterator[dict]) -> Iterator[tuple]:
        rows = list(group)
        component_by_doc = {row["doc_id"]: row["component"] for row in rows}
        shingle_sets = defaultdict(list)
        for row, shingles in zip(
            rows, minhash.shingle_sets(pa.array([row["text"] for row in rows]))
        ):
            shingle_sets[row["doc_id"]].append(shingles)

        for doc_id, partner in (
            (row["doc_id"], partner)
            for row in rows
            for partner in row["partners"].tolist()
        ):
            src, dst = component_by_doc[doc_id], component_by_doc[partner]
            if src != dst and any(
                minhash.are_similar(a, b)
                for a in shingle_sets[doc_id]
                for b in shingle_sets[partner]
            ):
                component_by_doc = {
                    member: src if label == dst else label
                    for member, label in component_by_doc.items()
                }
                yield src, dst

    return map_groups(
        candidates, _BLOCK_PAIR_KEY, verify_pairs, "doc_id long, other long"
    )
