"""Check removal effects against a reference Markov chain built from individual journeys and solved iteratively."""

from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tests.builders import Record, make_df, get_page_paths, read_records, visit
from tests.compare import assert_same_rows, collect_sorted_rows
from visitmill.operators import attribution
from visitmill.plans import visitors


def count_transitions(records: list[Record]) -> Counter:
    valid_records = [
        record
        for record in records
        if None not in (record["fullVisitorId"], record["visitStartTime"])
    ]
    sources = [
        (record["trafficSource"] or {}).get("source") for record in valid_records
    ]
    source_counts = Counter(source for source in sources if source is not None)
    top_sources = sorted(
        source_counts, key=lambda source: (-source_counts[source], source)
    )[:5]
    histories = defaultdict(list)
    transitions = Counter()
    for record, source in zip(valid_records, sources):
        converted = "/checkout/done" in get_page_paths(record)
        channel = source if source in top_sources else "other source"
        histories[record["fullVisitorId"]].append(
            (record["visitStartTime"], converted, channel)
        )
    for history in histories.values():
        states = ["START"]
        for _, converted, channel in sorted(history):
            states += [channel, "WON", "START"] if converted else [channel]
        transitions.update(pairwise([*states, "LOST"]))
    del transitions["WON", "START"], transitions["START", "LOST"]
    return transitions


def conversion_probability(transitions: Counter, removed_channel: str | None) -> float:
    outgoing_counts = Counter(source for source, _ in transitions.elements())
    probs = Counter()
    for _ in range(5000):
        prev_probs, probs = probs, Counter(WON=1)
        for (source, target), count in transitions.items():
            if source != removed_channel:
                probs[source] += prev_probs[target] * count / outgoing_counts[source]
    return probs["START"]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_removal_effects_match_reference_markov_chain(spark, request, data):
    data_dir = request.getfixturevalue(data)
    transitions = count_transitions(read_records(data_dir))
    visit_counts = Counter(
        source for source, _ in transitions.elements() if source != "START"
    )
    baseline = conversion_probability(transitions, None)
    expected = [
        (channel, count, 1 - conversion_probability(transitions, channel) / baseline)
        for channel, count in visit_counts.items()
    ]
    assert_same_rows(
        collect_sorted_rows(visitors.source_removal_effect(spark, data_dir)), expected
    )


def test_removal_effect_is_null_without_conversions(spark):
    visits = make_df(spark, [visit(0, source="mail"), visit(1, source=None)])
    assert collect_sorted_rows(attribution.source_removal_effect(visits)) == [
        ("mail", 1, None),
        ("other source", 1, None),
    ]
