"""SQL builders for arrays of text spans. Offsets are in code points, and ``stop`` is exclusive."""

from scenecat.functions.evaluation import let

# Maximum context captured on each side of a match, truncated at the neighbouring match.
CONTEXT_CHARS = 32


def matches(text: str, pattern: str, prefilter: str) -> str:
    """Return SQL for regex matches as (start, stop, value, before, after) structs.

    Spark does not return match offsets, so they are computed as a prefix sum of match and gap
    lengths. Text that does not match the cheaper ``prefilter`` regex is skipped.
    """
    stops = _prefix_scan(
        "transform(found, (value, i) -> length(gaps[i]) + length(value))", "{} + {}"
    )
    structs = f"""transform({stops}, (stop, i) -> named_struct(
        'start', stop - length(found[i]), 'stop', stop, 'value', found[i],
        'before', right(gaps[i], {CONTEXT_CHARS}),
        'after', left(gaps[i + 1], {CONTEXT_CHARS})))"""
    gaps = f"if(size(found) > 0, split({text}, r'{pattern}'), NULL)"
    hits = let(
        "found",
        f"regexp_extract_all({text}, r'{pattern}', 0)",
        let("gaps", gaps, structs),
    )
    return f"if({text} RLIKE r'{prefilter}', {hits}, array())"


def group_overlapping_spans(spans: str) -> str:
    """Return SQL that sorts spans by their first field, ``start``, and groups transitive overlaps."""
    group_starts = """filter(transform(ordered, (span, i) -> i),
        i -> i = 0 OR ordered[i].start >= reach[i - 1])"""
    groups = """transform(firsts, (head, n) ->
        slice(ordered, head + 1, coalesce(get(firsts, n + 1), size(ordered)) - head))"""
    max_stops = _prefix_scan("ordered.stop", "greatest({}, {})")
    return let(
        "ordered",
        f"sort_array({spans})",
        let("reach", max_stops, let("firsts", group_starts, groups)),
    )


def mask_spans(text: str, spans: str) -> str:
    """Return SQL that replaces each group of overlapping spans with a placeholder like ``[EMAIL]``.

    The placeholder is the kind of the group's first span. Segments are sliced from a character
    array because ``substring`` scans from the start of the text on every call.
    """
    start = "coalesce(array_max(get(groups, n - 1).stop), 0)"
    stop = "coalesce(get(groups, n)[0].start, size(letters))"
    segments = f"""transform(sequence(0, size(groups)), n -> concat(
        array_join(slice(letters, {start} + 1, {stop} - {start}), ''),
        coalesce('[' || upper(get(groups, n)[0].kind) || ']', '')))"""
    masked = let("letters", f"split({text}, '')", f"array_join({segments}, '')")
    return let(
        "groups",
        group_overlapping_spans(spans),
        f"if(size(groups) > 0, {masked}, {text})",
    )


def _prefix_scan(values: str, operation: str) -> str:
    """Return SQL for an inclusive prefix scan, doubling the stride over ``log(n)`` passes."""
    previous = "totals[k - shiftleft(1, pass)]"
    step = f"""transform(totals, (total, k) ->
        if(k < shiftleft(1, pass), total, {operation.format("total", previous)}))"""
    passes = "sequence(0, int(log2(size(terms) + 1)))"
    return let("terms", values, f"aggregate({passes}, terms, (totals, pass) -> {step})")
