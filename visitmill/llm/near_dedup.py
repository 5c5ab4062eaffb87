"""Near-duplicate document detection using SimHash over word shingles and multi-index hashing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from visitmill.llm.components import connected_components
from visitmill.llm.corpus import DOC_KEY, WORD_PATTERN, ascii_lower, select_texts
from visitmill.llm.simhash import multi_index_neighbours, simhash
from visitmill.operators.joins import salted_join
from visitmill.sources.scratch import materialize


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, segments: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns, for every input row, ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the group's smallest id),
    ``group_size`` and ``kept`` (true for rows with that id). Null and empty texts have fingerprint 0
    and are matched like any other. ``component_id`` is null only if every id in the group is null. Duplicate rows
    all count and get the same result. The number of ``segments`` affects the search cost but not the result.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(fingerprint_documents(docs, shingle_words))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("rows")
        )
    )
    components = connected_components(
        multi_index_neighbours(distinct, max_distance, segments)
    )
    labelled = distinct.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    duplicates = labelled.filter(col("component").isNotNull() | (col("rows") > 1))
    members = materialize(
        duplicates.withColumn("component", coalesce("component", "fingerprint"))
    )
    group_aggs = [F.min("first_id").alias("first_id"), F.sum("rows").alias("rows")]
    group_stats = members.groupBy("component").agg(*group_aggs)
    fingerprint_groups = salted_join(
        members.select("fingerprint", "component"), group_stats, ["component"]
    )
    component_id = coalesce("first_id", "doc_id")
    return salted_join(
        fingerprints, fingerprint_groups, ["fingerprint"], "left"
    ).select(
        *DOC_KEY,
        "fingerprint",
        component_id.alias("component_id"),
        coalesce("rows", lit(1)).alias("group_size"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the SimHash of the text's shingles for every input row.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle is hashed as its words joined by
    spaces. A text with too few words forms a single shingle, and a text without words has fingerprint 0.
    """
    words = select_texts(docs).select(
        *DOC_KEY,
        regexp_extract_all(ascii_lower("text"), lit(WORD_PATTERN), 0).alias("words"),
    )
    num_shingles = greatest(size("words") - shingle_words + 1, lit(1))
    shifted = [
        F.slice("words", offset + 1, num_shingles).alias(f"word_{offset}")
        for offset in range(shingle_words)
    ]
    shingles = words.select(
        *DOC_KEY, posexplode_outer(arrays_zip(*shifted)).alias("at", "shingle")
    )
    feature = xxhash64(
        concat_ws(" ", *[f"shingle.word_{offset}" for offset in range(shingle_words)])
    )
    weight = col("at").isNotNull().cast("long")
    features = shingles.select(
        *DOC_KEY, "at", feature.alias("feature"), weight.alias("weight")
    )
    fingerprints = simhash(
        features, DOC_KEY, count_if(zeroifnull("at") == 0).alias("rows")
    )
    return fingerprints.withColumn("row", explode(sequence(lit(1), "rows"))).select(
        *DOC_KEY, "fingerprint"
    )
