"""Jobs that rewrite raw export files line by line: sorted for replay, or sampled for tests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import btrim, col, lit, when

from visitmill.functions.json_text import JSON_SPACE
from visitmill.operators.groups import repartition_if_few_splits
from visitmill.operators.joins import bloom_prefilter
from visitmill.operators.ordered import ROW_ID_COLUMN, sort_into_slices, with_positions
from visitmill.operators.parsing import parse_visit_keys
from visitmill.schema import START
from visitmill.session import cached
from visitmill.sources.line_files import write_lines
from visitmill.sources.paths import SharedPath
from visitmill.sources.quarantine import Quarantine
from visitmill.sources.scratch import materialize

SAMPLE_STEP = 100


def sort_files(lines: DataFrame, output_dir: SharedPath) -> DataFrame:
    """Write each file to ``output_dir/sorted`` with its lines stripped and sorted by start time, then by text.

    Lines without an integer start time are quarantined. Returns the written lines with ``position`` and start
    time. ``line_no`` is the last sort key only so that heavily duplicated lines can be split across partitions.
    """
    target = (output_dir / "sorted").unused()
    stripped = repartition_if_few_splits(lines).withColumn(
        "stripped", btrim("line", lit(JSON_SPACE))
    )
    is_sortable = col(START).isNotNull()
    text = when(is_sortable, col("stripped")).otherwise(col("line"))
    parsed = parse_visit_keys(stripped, "stripped").withColumns(
        {"line": text, "valid": is_sortable}
    )
    sort_keys = ["file_name", START, "line", "line_no"]
    with cached(parsed.select(*sort_keys, "valid", "problem")) as validated:
        Quarantine(output_dir).keep(validated, lines.columns, "unsortable")
        sorted_lines = sort_into_slices(
            validated.filter("valid").select(*sort_keys), sort_keys
        )
    write_lines(sorted_lines, target, ROW_ID_COLUMN)
    return with_positions(sorted_lines, "file_name").select(
        "file_name", "position", START, "line"
    )


def sample_files(
    lines: DataFrame,
    output_dir: SharedPath,
    step: int = SAMPLE_STEP,
    has_gaps: bool = True,
) -> DataFrame:
    """Write lines ``step``, 2 * ``step`` and so on of each file to ``output_dir/sampled``, and return them.

    If ``line_no`` has no gaps, it is used as the position and only the sample is shuffled. Otherwise only the line
    numbers are sorted, and the sampled numbers are joined back to their text, prefiltered with a Bloom filter.
    """
    if step < 1:
        raise ValueError(f"cannot keep one line in {step}")
    target = (output_dir / "sampled").unused()
    is_sampled = col("position") % step == 0
    if has_gaps:
        key_cols = ["file_name", "line_no"]
        numbered = with_positions(
            sort_into_slices(lines.select(*key_cols), key_cols), "file_name"
        )
        sampled_keys = materialize(numbered.filter(is_sampled))
        sampled_lines = bloom_prefilter(lines, sampled_keys, key_cols).join(
            sampled_keys, key_cols
        )
    else:
        sampled_lines = lines.withColumnRenamed("line_no", "position").filter(
            is_sampled
        )
    sample = materialize(sampled_lines.select("file_name", "position", "line"))
    write_lines(sample.repartitionByRange("file_name", "position"), target, "position")
    return sample
