"""Detect benchmark items in documents, even if their numbers, names or units were changed.

Both sides are normalized to templates that replace such tokens with typed slots: "Ann walks 3
miles" and "Bob walks 12 km" both become "<name> walks <number> <unit>". Sliding windows over the
templates are joined by hash, and aligned windows are kept if their slots are filled consistently.
The implementation uses only DataFrame operations.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from landfall.functions.sqltext import exprs, literal, literal_list
from landfall.llm.bitmaps import Bitmap
from landfall.llm.corpus import select_id_and_text, join_on_doc_id
from landfall.operators.snapshots import Snapshot, create_snapshot

# Matches a run of letters, a number with its separators, or a unit symbol.
TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9](?:[0-9.,]*[0-9])?|\p{N}+|[%°\p{Sc}]"

# English number words that can replace digits.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, money, proportion and temperature.
UNIT_WORDS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph
    $ € £ ¥ cent cents dollar dollars euro euros
    % percent
    ° degree degrees celsius fahrenheit
""".split()


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for matching a benchmark item in a document. All lengths are in tokens.

    Windows have `window` tokens. A shorter item forms a single window, and items with fewer than
    `min_item_tokens` are skipped as inconclusive. The matched windows must cover
    `min_matched_tokens` of the item, or all of it. A `min_consistency` of 1 requires a strict
    one-to-one mapping of slot values. Verbatim windows count regardless of surrounding slot values.

    A template with only slots would match anything. Aligned windows with different slot values must
    therefore contain `min_literal_tokens` literal (non-slot) tokens in total, or cover the whole
    item and contain at least one.
    """

    window: int = 8
    min_item_tokens: int = 4
    min_matched_tokens: int = 13
    min_consistency: float = 0.8
    min_literal_tokens: int = 3


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row for each pair of a document and a `benchmark` (item_id, text) item it contains.

    Besides `doc_id` and `item_id`, each row has the item's `matched_tokens`, their fraction of the
    item as `coverage`, the zero-based `first_token` and `last_token` of the match in the document,
    and whether the item was `reparameterised`. Matching ignores case, punctuation and whitespace.

    Null and empty texts match nothing. Rows with the same id, including null, count as one
    document or item. Other columns are ignored. If either input is empty, so is the result.
    """
    item_windows = create_snapshot(
        _build_item_windows(benchmark, criteria),
        widths="collect_set(size(item_form))",
        reach="max(abs(distance))",
    )
    widths = sorted(item_windows.measures["widths"]) or [criteria.window]
    templates_df = _build_templates(
        select_id_and_text(documents, id_column, text_column)
    )
    candidates_df = _match_windows(
        _build_document_windows(
            templates_df, widths, item_windows.measures["reach"] or 0
        ),
        item_windows,
    )
    return (
        _align_matches(candidates_df, criteria)
        .selectExpr("*", "explode(matched) AS item_token")
        .groupBy("doc_id", "item_id")
        .agg(
            *exprs(
                "count(DISTINCT item_token) AS matched_tokens",
                "max(item_tokens) AS item_tokens",
                "min(item_token + shift) AS first_token",
                "max(item_token + shift) AS last_token",
                "NOT every(array_contains(copied, item_token)) AS reparameterised",
            )
        )
        .filter(f"matched_tokens >= least(item_tokens, {criteria.min_matched_tokens})")
        .selectExpr(
            "* EXCEPT (item_tokens)", "matched_tokens / item_tokens AS coverage"
        )
    )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and its matched item count (`n_items`).

    `item_id`, `coverage` and `reparameterised` describe the item with the highest coverage, with
    ties broken by smallest id. Clean rows get null, 0 and false. See `find_benchmark_items` for
    edge cases.
    """
    texts_df = select_id_and_text(documents, id_column, text_column)
    best_match_expr = "min_by(struct(item_id, coverage, reparameterised), struct(-coverage, item_id)) AS best"
    matches_df = (
        find_benchmark_items(texts_df, benchmark, criteria)
        .groupBy("doc_id")
        .agg(*exprs("count(*) AS n_items", best_match_expr))
    )
    return join_on_doc_id(texts_df.select("doc_id"), matches_df, "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(best.coverage, 0) AS coverage",
        "coalesce(best.reparameterised, false) AS reparameterised",
    )


def _build_templates(texts_df: DataFrame) -> DataFrame:
    """Tokenize each text into lowercase `words` and a parallel `template` array.

    Tokens are classified without context, so a passage has the same template wherever it appears.
    As a result, every capitalized word counts as a name, even at the start of a sentence.
    """
    template_token_expr = f"""
        CASE WHEN ascii(word) BETWEEN ascii('0') AND ascii('9') THEN '<number>'
             WHEN word IN ({literal_list(NUMBER_WORDS)}) THEN '<number>'
             WHEN word IN ({literal_list(UNIT_WORDS)}) THEN '<unit>'
             WHEN word <> token THEN '<name>'
             ELSE word END"""
    tokens_expr = f"regexp_extract_all(text, {literal(TOKEN_PATTERN)}, 0) AS tokens"
    return (
        texts_df.selectExpr("doc_id", tokens_expr)
        .selectExpr("*", "transform(tokens, token -> lower(token)) AS words")
        .selectExpr(
            "doc_id",
            "words",
            f"zip_with(tokens, words, (token, word) -> {template_token_expr}) AS template",
        )
    )


def _build_item_windows(benchmark: DataFrame, criteria: MatchCriteria) -> DataFrame:
    """Build the sliding windows of each benchmark item, with a join key for each form.

    Each window has two forms: its template and its words. The word form catches copies whose
    capitalization changed, which also changes which tokens count as names.

    A template with only slots would join to every list of numbers or names in the corpus. It is
    keyed by the hash of an anchor instead, the nearest window on either side that contains a
    literal token, and is compared at its `distance` from that anchor.
    """
    literal_positions_expr = (
        "filter(sequence(0, size(words) - 1), n -> NOT startswith(template[n], '<'))"
    )
    anchors_expr = """
        IF(size(item_literals) > 0, array(item_start), array_compact(array(
            array_max(filter(literal_places, n -> n < item_start)),
            array_min(filter(literal_places, n -> n > item_start)) - width + 1)))"""
    forms_expr = f"""
        array_union(
            transform({anchors_expr}, anchor -> named_struct(
                'item_form', item_template,
                'window_hash', xxhash64(slice(template, anchor + 1, width)),
                'distance', item_start - anchor)),
            array(named_struct(
                'item_form', item_words, 'window_hash', xxhash64(item_words), 'distance', 0)))"""
    return (
        _build_templates(select_id_and_text(benchmark, "item_id").distinct())
        .filter(f"size(words) >= greatest(1, {criteria.min_item_tokens})")
        .selectExpr(
            "*",
            f"least(size(words), {criteria.window}) AS width",
            f"{literal_positions_expr} AS literal_places",
        )
        .selectExpr("*", "explode(sequence(0, size(words) - width)) AS item_start")
        .selectExpr(
            "*",
            "slice(words, item_start + 1, width) AS item_words",
            "slice(template, item_start + 1, width) AS item_template",
            """filter(sequence(item_start, item_start + width - 1),
                      n -> NOT startswith(template[n], '<')) AS item_literals""",
        )
        .selectExpr(
            "doc_id AS item_id",
            "size(words) AS item_tokens",
            "item_start",
            "item_words",
            "item_template",
            "item_literals",
            f"inline({forms_expr})",
        )
    )


def _build_document_windows(
    templates_df: DataFrame, widths: list[int], max_distance: int
) -> DataFrame:
    """Build all sliding windows of the given widths, keyed by both template hash and word hash.

    `words` and `template` start at token offset `origin`. An anchor has exactly one literal token,
    so only such windows include `max_distance` tokens of context on either side.
    """

    def window_hash_expr(column: str) -> str:
        # Hashing the elements directly gives the same hash as their slice, without allocating it.
        elements = [f"{column}[start + {n}]" for n in range(max(widths))]
        cases = (
            f"WHEN {width} THEN xxhash64({', '.join(elements[:width])})"
            for width in widths
        )
        return f"CASE width {' '.join(cases)} END"

    starts_expr = "IF(size(words) >= width, sequence(0, size(words) - width), NULL)"
    slot_count_expr = " + ".join(
        f"int(startswith(get(template, start + {n}), '<'))" for n in range(max(widths))
    )
    margin_expr = f"IF({slot_count_expr} = width - 1, {max_distance}, 0)"
    return (
        templates_df.selectExpr("*", f"explode(array({literal_list(widths)})) AS width")
        .selectExpr("*", f"explode({starts_expr}) AS start")
        .selectExpr(
            "*",
            f"{window_hash_expr('template')} AS template_hash",
            f"{window_hash_expr('words')} AS word_hash",
        )
        .selectExpr(
            "*",
            "explode(array(template_hash, nullif(word_hash, template_hash))) AS window_hash",
        )
        .selectExpr("*", f"{margin_expr} AS margin")
        .selectExpr(
            "*",
            "greatest(0, start - margin) AS origin",
            "start + width + margin AS stop",
        )
        .selectExpr(
            "doc_id",
            "start",
            "origin",
            "window_hash",
            "slice(words, origin + 1, stop - origin) AS words",
            "slice(template, origin + 1, stop - origin) AS template",
        )
    )


def _match_windows(doc_windows_df: DataFrame, item_windows: Snapshot) -> DataFrame:
    """Join document windows to benchmark item windows on `window_hash`.

    The document windows are dozens of times the size of the corpus. If the item windows are too
    large to broadcast, a bitmap of their hashes filters out nearly all non-matching document
    windows before the shuffle.
    """
    if not item_windows.is_small():
        doc_windows_df = Bitmap.of(item_windows.frame, "window_hash").passing(
            doc_windows_df
        )
    slice_args = "start + distance - origin + 1, size(item_form)"
    return (
        doc_windows_df.join(item_windows.join_side(), "window_hash")
        .filter("start + distance >= origin")
        .selectExpr(
            "* EXCEPT (start, words, template)",
            "start + distance AS start",
            f"slice(words, {slice_args}) AS words",
            f"slice(template, {slice_args}) AS template",
        )
    )


def _align_matches(candidates_df: DataFrame, criteria: MatchCriteria) -> DataFrame:
    """Group candidate windows by document, item and offset (`shift`), and check slot consistency.

    `matched` holds the positions of the matched item tokens, and `copied` those matched verbatim.
    Each slot binds an item value to a document value. Consistency is 1 if the bindings are
    one-to-one and decreases with every extra binding. Group size is bounded by the item's length.

    If a group fails as a whole, its verbatim or at least half-literal windows are evaluated
    separately, so that a list of unrelated values does not mask the copied prose next to it.
    """

    def collect_distinct_expr(array_column: str, condition: str) -> str:
        return f"array_distinct(flatten(collect_set({array_column}) FILTER (WHERE {condition})))"

    def is_consistent_expr(bindings_column: str) -> str:
        distinct_counts = (
            f"size(array_distinct({bindings_column}.{side}))"
            for side in ("item_words", "words")
        )
        consistency_expr = f"coalesce(try_divide(least({', '.join(distinct_counts)}), size({bindings_column})), 1)"
        return f"{consistency_expr} >= {criteria.min_consistency}"

    bindings_expr = """
        filter(arrays_zip(item_template, item_words, words),
               token -> startswith(token.item_template, '<'))"""
    is_significant_expr = f"literal_tokens >= {criteria.min_literal_tokens} OR size(covered) = item_tokens"
    matched_expr = f"""
        CASE WHEN ({is_significant_expr}) AND {is_consistent_expr("bindings")} THEN covered
             WHEN {is_consistent_expr("prose_bindings")} THEN prose
             ELSE copied END"""
    # Check for hash collisions here: doing it in the join condition would slice every window.
    return (
        candidates_df.selectExpr(
            "doc_id",
            "item_id",
            "item_tokens",
            "start - item_start AS shift",
            "sequence(item_start, item_start + size(item_words) - 1) AS covered",
            "item_literals",
            f"{bindings_expr} AS bindings",
            "item_form IN (template, words) AS is_equal",
            "item_words = words AS is_copy",
            "item_words = words OR 2 * size(item_literals) >= size(item_words) AS is_prose",
        )
        .groupBy("doc_id", "item_id", "item_tokens", "shift")
        .agg(
            *exprs(
                f"{collect_distinct_expr('covered', 'is_equal')} AS covered",
                f"{collect_distinct_expr('covered', 'is_equal AND is_prose')} AS prose",
                f"{collect_distinct_expr('covered', 'is_copy')} AS copied",
                f"{collect_distinct_expr('bindings', 'is_equal')} AS bindings",
                f"{collect_distinct_expr('bindings', 'is_equal AND is_prose')} AS prose_bindings",
                f"size({collect_distinct_expr('item_literals', 'is_equal')}) AS literal_tokens",
            )
        )
        .selectExpr(
            "doc_id",
            "item_id",
            "item_tokens",
            "shift",
            "copied",
            f"{matched_expr} AS matched",
        )
    )
