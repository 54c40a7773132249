"""I-Match fingerprints: hashes of a text's mid-frequency terms.

Very common terms are not discriminative, and very rare ones are typos, dates and session ids.
Hashing only the terms in between gives near-duplicates the same signature (Chowdhury et al. 2002).
One edit to such a term would still change it, so additional signatures use random subsets of the
lexicon (Kolcz et al. 2004). Here the subsets decrease in size: near-duplicates match on most
signatures, texts that share half their terms on a few, and unrelated texts on hardly any.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_remove,
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    ln,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from hemline.llm.ragged import Ragged, mix
from hemline.llm.tasks import (
    annotate,
    sanitize_text,
    add_library_to_worker_path,
    slices,
    unused_column_name,
)
from hemline.llm.words import shingles, term_hashes
from hemline.operators.joins import fits_broadcast, lookup_join
from hemline.runtime import stage

# The signature of a text that has no term in a subset.
EMPTY_SIGNATURE = 0

# Shingle size, in terms. Texts with the same minimum shingle hash form a near-duplicate family.
_FAMILY_TERMS = 3


@dataclass(frozen=True)
class IMatchSigner:
    """Computes I-Match signatures over random subsets of the lexicon.

    The subsets shrink geometrically from the whole lexicon down to ``least_share``, so the first
    signature is plain I-Match for a text with good lexicon coverage. If a text has at most
    ``min_terms`` lexicon terms, all its out-of-lexicon terms are hashed too. That fraction tapers
    to zero once a further ``min_share`` of its terms is in the lexicon. This prevents a few terms
    from determining a long text's signature, and unrelated short texts from matching.
    """

    subsets: int = 64
    least_share: float = 0.001
    min_terms: int = 5
    min_share: float = 0.2

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' terms from their signatures.

        Signatures match in subsets small enough to exclude every term unique to one text, yet
        large enough to be non-empty. Their sizes span the ratio of all terms to differing terms.
        """
        num_matching = size(array_remove(array_intersect(left, right), EMPTY_SIGNATURE))
        distance = F.pow(lit(self.least_share), num_matching / max(self.subsets - 1, 1))
        return when(left == right, 1.0).otherwise(1 - distance)

    def sign(self, terms: Ragged, in_lexicon: np.ndarray) -> pa.Array:
        """Compute one signature per subset for each row of sorted, distinct terms."""
        surplus = (terms.where(in_lexicon).sizes - self.min_terms)[terms.rows()]
        surplus_cutoff = (self.min_share * terms.sizes)[terms.rows()]
        terms = terms.where(
            in_lexicon | (surplus <= surplus_cutoff * (mix(terms.values) / 2.0**64))
        )
        multipliers = mix(np.arange(1, self.subsets + 1, dtype=np.uint64)) | np.uint64(
            1
        )
        signatures = np.empty((len(terms), len(multipliers)), np.uint64)
        fractions = np.geomspace(1, self.least_share, self.subsets)
        for subset, (multiplier, fraction) in enumerate(zip(multipliers, fractions)):
            sampled = terms.where(
                terms.values * multiplier <= np.uint64(int(fraction * 2**64) - 1)
            )
            positional_hashes = mix(sampled.values + sampled.places().view(np.uint64))
            signatures[:, subset] = mix(
                sampled.holding(positional_hashes).sums() * multiplier
            )
        return Ragged.of_sizes(
            signatures.ravel(), np.full(len(terms), len(multipliers))
        ).to_arrow()


def build_lexicon(
    docs_df: DataFrame, min_idf: float = math.log(20), max_idf: float = math.log(10_000)
) -> DataFrame:
    """Return the hashed ``term`` and ``idf`` of terms in the IDF range found in two or more texts.

    IDF is ln(texts / texts with the term) over the distinct texts of ``docs_df(text)``, with null
    treated as empty. For a term below ``min_idf``, it is recomputed over near-duplicate families,
    so that a heavily duplicated text keeps its terms. Regardless of corpus size, the lexicon has at
    most exp(max_idf) times as many terms as the average text.
    """
    texts_df = docs_df.select(sanitize_text("text").alias("text"))
    texts_df = texts_df.withColumn("digest", unhex(sha2("text", 256)))
    weights_df = _compute_text_weights(texts_df)
    num_texts, num_families = weights_df.agg(
        count("*"), F.round(F.sum("of_family"))
    ).first()
    duplicates_df = weights_df.where("of_text < 1 OR of_family < 1")
    weighted_df = (
        lookup_join(texts_df, duplicates_df, ["digest"], "left")
        .drop("digest")
        .fillna(1.0)
    )
    doc_freq_df = (
        weighted_df.mapInArrow(_count_terms, "term long, texts double, families double")
        .groupBy("term")
        .agg(
            expr("round(sum(texts)) AS texts"),
            expr("round(sum(families), 6) AS families"),
        )
    )
    text_idf = ln(lit(num_texts) / col("texts"))
    family_idf = least(
        ln(lit(num_families) / greatest("families", lit(1))), lit(max_idf)
    )
    idf = when(text_idf < min_idf, family_idf).otherwise(text_idf)
    terms_df = doc_freq_df.where("texts > 1").select("term", idf.alias("idf"))
    return stage(terms_df.where(col("idf").between(min_idf, max_idf)), "lexicon")


def add_signatures(
    df: DataFrame,
    lexicon_df: DataFrame,
    text_col: str = "text",
    output: str = "signatures",
    signer: IMatchSigner = IMatchSigner(),
) -> DataFrame:
    """Add or replace ``output``, an array of one 64-bit signature per lexicon subset.

    Identical texts get identical signatures. A null text is treated as empty, and all its
    signatures are ``EMPTY_SIGNATURE``. A lexicon small enough to broadcast is shipped to the tasks
    to avoid a shuffle. A larger one is joined to the terms, with the same result.
    """
    if not fits_broadcast(lexicon_df.select("term")):
        return _add_signatures_via_join(df, lexicon_df, text_col, output, signer)
    lexicon_terms = np.sort(
        lexicon_df.select("term").toArrow()["term"].to_numpy().view(np.uint64)
    )
    sign_batch = partial(_compute_signatures, signer, lexicon_terms, output)
    return annotate(df, text_col, sign_batch, f"{output} array<long>")


def signatures_to_hex(signatures: Column) -> Column:
    """Format the signatures as a hyphen-separated string of hexadecimal numbers."""
    return array_join(transform(signatures, lambda signature: F.hex(signature)), "-")


def _compute_text_weights(texts: DataFrame) -> DataFrame:
    """Compute per-``digest`` weights ``of_text`` (1 / rows) and ``of_family`` (1 / family size)."""
    with_family_df = annotate(texts, "text", _assign_family_ids, "family long")
    row_counts_df = stage(
        with_family_df.groupBy("digest", "family").agg(count("*").alias("rows")),
        "copies",
    )
    family_sizes_df = (
        row_counts_df.groupBy("family")
        .agg(count("*").alias("texts"))
        .where("texts > 1")
    )
    weights_df = lookup_join(
        row_counts_df, stage(family_sizes_df, "families"), ["family"], "left"
    ).selectExpr("digest", "1 / rows AS of_text", "1 / coalesce(texts, 1) AS of_family")
    return stage(weights_df, "weights")


def _assign_family_ids(texts: pa.Array) -> dict:
    hashes = shingles(term_hashes(texts), _FAMILY_TERMS)
    non_empty = hashes.sizes > 0
    min_hashes = np.zeros(len(hashes), np.uint64)
    min_hashes[non_empty] = np.minimum.reduceat(
        hashes.values, hashes.offsets[:-1][non_empty]
    )
    return {"family": min_hashes.view(np.int64)}


def _count_terms(batches):
    for batch in batches:
        terms = Ragged.stacked(
            term_hashes(texts).distinct() for texts in slices(batch["text"])
        )
        encoded = pa.array(terms.values.view(np.int64)).dictionary_encode()
        text_weights, family_weights = (
            batch["of_text"].to_numpy(),
            batch["of_family"].to_numpy(),
        )
        counts = {
            name: np.bincount(encoded.indices, np.repeat(weights, terms.sizes)).astype(
                float
            )
            for name, weights in (
                ("texts", text_weights),
                ("families", text_weights * family_weights),
            )
        }
        yield pa.record_batch({"term": encoded.dictionary, **counts})


def _compute_signatures(
    signer: IMatchSigner, known: np.ndarray, output: str, texts: pa.Array
) -> dict:
    terms = term_hashes(texts).distinct()
    lookup_idx = np.searchsorted(known, terms.values)
    in_lexicon = lookup_idx < len(known)
    in_lexicon[in_lexicon] = known[lookup_idx[in_lexicon]] == terms.values[in_lexicon]
    return {output: signer.sign(terms, in_lexicon)}


def _extract_terms(texts: pa.Array) -> dict:
    return {"terms": term_hashes(texts).distinct().to_arrow()}


def _add_signatures_via_join(
    df: DataFrame,
    lexicon_df: DataFrame,
    text_col: str,
    output: str,
    signer: IMatchSigner,
) -> DataFrame:
    @arrow_udf("array<long>")
    def sign(terms: pa.Array, in_lexicon: pa.Array) -> pa.Array:
        int64_terms = Ragged.from_arrow(terms)
        uint64_terms = int64_terms.holding(int64_terms.values.view(np.uint64))
        return signer.sign(uint64_terms, Ragged.from_arrow(in_lexicon).values)

    join_key = unused_column_name(df, "text_digest")
    keyed_df = df.withColumn(join_key, unhex(sha2(sanitize_text(text_col), 256)))
    term_arrays_df = (
        annotate(keyed_df, text_col, _extract_terms, "terms array<long>")
        .select(join_key, "terms")
        .distinct()
    )
    terms_df = stage(term_arrays_df, "terms").select(
        join_key, posexplode_outer("terms").alias("place", "term")
    )
    term_struct = struct("place", "term", col("idf").isNotNull().alias("in_lexicon"))
    grouped_df = (
        lookup_join(terms_df, lexicon_df, ["term"], "left")
        .groupBy(join_key)
        .agg(
            sort_array(collect_list(when(col("term").isNotNull(), term_struct))).alias(
                "terms"
            )
        )
    )
    signatures_df = grouped_df.select(
        join_key, sign("terms.term", "terms.in_lexicon").alias(output)
    )
    return lookup_join(
        keyed_df.drop(output), stage(signatures_df, "signatures"), [join_key]
    ).drop(join_key)
