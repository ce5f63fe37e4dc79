"""Reconstruct conversation threads from messages that use ``>`` quoting, such as emails and forum posts.

Each message is parsed into blocks by quote level. Their sentences and lines (passages) are normalised
and hashed, and quoted passages are joined to the earlier messages that contain them unquoted (their
sources). A message's parent is the highest-scoring source at its shallowest matched quote level.
Only DataFrame functions are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.functions.sql import BEFORE_CURRENT_ROW, evaluate_once, over
from levelcast.llm.tables import Scratch, number_rows, store
from levelcast.operators.skew import salted_join

# Match the quote markers at the start of a line, and the attribution line that introduces a quote.
_QUOTE_PREFIX_PATTERN = r"r'^(?:[ \t]*+>)++'"
_ATTRIBUTION_PATTERN = r"r'(?i)\b(wrote|writes|said)\s*:\s*$'"

# The grouping key for a reply's candidate parent, and the weight that one quoted passage adds to its support.
_CANDIDATE_KEY = ("message_id", "level", "original")
_VOTE_WEIGHT_EXPR = "1000000L * size DIV writers"

# For each quote level of a message, shallowest first: the hash of its first sentence and a hash of all its passages.
_CONTEXTS_EXPR = """transform(
    transform(
        sort_array(array_remove(array_distinct(passages.level), 0)),
        level -> filter(passages, own -> own.level = level)),
    quote -> named_struct('level', quote[0].level, 'opening', quote[0].passage, 'whole', xxhash64(quote.passage)))"""


def build_conversations(messages: DataFrame) -> DataFrame:
    """Thread messages into conversations, returning one row per message with quoted text removed.

    ``messages`` must have a ``message_id``, a ``forum`` that scopes quote matching, a ``sent`` of any
    sortable type, a ``role`` and a ``text``. The result adds ``parent_id``, ``conversation_id`` (the
    root message's id), ``depth`` in the reply tree, and a zero-based ``position`` ordered by ``sent``
    and id, so a reply always follows its parent. Conversations are not collected into arrays because
    their size is unbounded.

    A message with no quote matching an earlier message starts a conversation. Passages with multiple
    sources are down-weighted. Ties in support go to the candidate whose own quote matches the reply's
    next quote level, in full or by first sentence, and then to the latest candidate.

    A null text is treated as empty, a null ``sent`` sorts first, and a null forum is its own forum.
    Rows with a null id are dropped, and duplicate ids keep the first row by ``sent``, role and
    unquoted text. Other columns are ignored.
    """
    with Scratch() as scratch:
        parsed = _parsed_messages(messages)
        passages = parsed.selectExpr(
            "message_id", "sent", "nearest", "contexts", "inline(passages)"
        )
        next_level = F.expr("get(filter(contexts, quote -> quote.level > level), 0)")
        parents = link_replies(
            passages.withColumn("context", next_level).drop("contexts"), scratch
        )
        links = scratch.store(
            parsed.select("message_id", "sent").join(parents, "message_id", "left")
        )
        scratch.keep_only(links)
        range_partitioned = _resolve_roots(links, scratch).repartitionByRange(
            "conversation_id", "sent", "message_id"
        )
        with_partition_id = scratch.store(
            range_partitioned.withColumn("part", F.spark_partition_id())
        )
        scratch.keep_only(with_partition_id)
        positions = store(
            number_rows(
                with_partition_id, ["conversation_id"], "sent, message_id", "position"
            ).drop("sent")
        )
    # Threading shuffles only hashes and ids; the message text is shuffled just for this final join.
    return parsed.join(positions.hint("shuffle_hash"), "message_id").select(
        "conversation_id",
        "position",
        "message_id",
        "parent_id",
        "depth",
        "forum",
        "sent",
        "role",
        "text",
    )


def parse_quotes(messages: DataFrame) -> DataFrame:
    """Replace ``text`` with ``blocks`` (consecutive lines at the same quote ``level``) and the unquoted ``own_text``.

    An attribution line such as "Ann wrote:" directly above a deeper quote is excluded from both.
    """
    level = f"regexp_count(regexp_extract(line, {_QUOTE_PREFIX_PATTERN}, 0), '>')"
    lines = rf"""transform(
        split(nvl(text, ''), r'\r\n|\r|\n'),
        line -> named_struct('level', {level}, 'body', regexp_replace(line, {_QUOTE_PREFIX_PATTERN}, '')))"""
    content_lines = f"""filter(
        lines, (line, n) -> NOT (nvl(get(lines, n + 1).level, 0) > line.level AND line.body RLIKE {_ATTRIBUTION_PATTERN}))"""
    block_starts = "filter(sequence(0, size(spoken) - 1), n -> NOT (spoken[n].level <=> get(spoken, n - 1).level))"
    blocks = r"""transform(starts, (start, n) -> named_struct(
        'level', spoken[start].level,
        'body', array_join(slice(spoken, start + 1, nvl(get(starts, n + 1), size(spoken)) - start).body, '\n')))"""
    unquoted_text = r"btrim(array_join(filter(blocks, block -> block.level = 0).body, '\n'), ' \t\n')"
    column_exprs = {
        "lines": evaluate_once(lines),
        "spoken": evaluate_once(content_lines),
        "starts": evaluate_once(block_starts),
        "blocks": evaluate_once(blocks),
    }
    for name, expr in {**column_exprs, "own_text": unquoted_text}.items():
        messages = messages.withColumn(name, F.expr(expr))
    return messages.drop("text", "lines", "spoken", "starts")


def link_replies(passages: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the ``parent_id`` of each ``message_id`` that quotes an earlier message.

    Quotes are never joined to every source of a passage, so the row count for a common passage grows
    with the sum of its sources and quotes rather than their product. Most quotes in a long thread are
    deeply nested, so those are looked up only for messages with no match at their ``nearest`` level.
    """
    unquoted = passages.filter("level = 0").withColumn(
        "writer", F.struct("sent", "message_id")
    )
    originals = scratch.store(
        unquoted.groupBy("passage").agg(
            F.expr("min(writer) AS original"), F.expr("count(*) AS writers")
        )
    )
    repeated = scratch.store(originals.filter("writers > 1"))

    def find_parents(quotes: DataFrame) -> DataFrame:
        matched = _join_earlier_originals(
            quotes, originals.filter("writers = 1").hint("shuffle_hash")
        )
        votes = matched.groupBy(*_CANDIDATE_KEY).agg(
            F.expr(f"sum({_VOTE_WEIGHT_EXPR}) AS support"), F.lit(0).alias("agreement")
        )
        if (
            not repeated.isEmpty()
            and not (
                ambiguous := scratch.store(_join_earlier_originals(quotes, repeated))
            ).isEmpty()
        ):
            sources = scratch.store(
                salted_join(
                    unquoted, repeated.select("passage"), ["passage"], ["message_id"]
                )
            )
            votes = _add_repeated_passage_votes(
                scratch.store(votes), ambiguous, sources, scratch
            )
        return votes.groupBy("message_id").agg(
            F.expr(
                "max(struct(-level, support, agreement, original)).original.message_id AS parent_id"
            )
        )

    direct_parents = scratch.store(find_parents(passages.filter("level = nearest")))
    nested_quotes = passages.filter("level > nearest")
    unmatched_ids = scratch.store(
        nested_quotes.select("message_id")
        .distinct()
        .join(direct_parents, "message_id", "left_anti")
    )
    return direct_parents.union(
        find_parents(
            scratch.store(nested_quotes.join(unmatched_ids, "message_id", "left_semi"))
        )
    )


def _join_earlier_originals(quotes: DataFrame, originals: DataFrame) -> DataFrame:
    return salted_join(quotes, originals, ["passage"], ["message_id"]).filter(
        "original < struct(sent, message_id)"
    )


def _add_repeated_passage_votes(
    votes: DataFrame, quotes: DataFrame, sources: DataFrame, scratch: Scratch
) -> DataFrame:
    """Update ``votes`` with the ``quotes`` of passages that have multiple ``sources``.

    Each quote adds its latest earlier source as a candidate for every degree of ``agreement`` between
    that source's own quote and the reply's next quote level: 2 for a full match, 1 for a matching first
    sentence, 0 for any source. The quote then votes for every candidate parent that is one of its sources.
    """
    key_exprs = "xxhash64(0, passage), xxhash64(1, passage, context.opening), xxhash64(2, passage, context.whole)"
    exploded_keys = f"posexplode(slice(array({key_exprs}), 1, if(context IS NULL, 1, 3))) AS (agreement, key)"
    keyed_quotes = quotes.selectExpr("sent", "message_id", "level", exploded_keys)
    latest_sources = _asof_join_writers(
        keyed_quotes,
        sources.selectExpr("sent", "message_id", "writer", exploded_keys),
        scratch,
    )

    def merge_votes(existing_votes: DataFrame, new_votes: DataFrame) -> DataFrame:
        grouped = existing_votes.unionByName(
            new_votes, allowMissingColumns=True
        ).groupBy(*_CANDIDATE_KEY)
        return grouped.agg(
            F.expr("sum(support) AS support"), F.expr("max(agreement) AS agreement")
        )

    candidates = scratch.store(
        merge_votes(votes, latest_sources.select(*_CANDIDATE_KEY, "agreement"))
    )
    weights = quotes.selectExpr(
        "message_id", "level", "passage", f"{_VOTE_WEIGHT_EXPR} AS support"
    )
    candidate_ids = candidates.selectExpr(
        *_CANDIDATE_KEY, "original.message_id AS writer_id"
    )
    candidate_votes = scratch.store(
        candidate_ids.join(weights, ["message_id", "level"])
    )
    source_passages = sources.selectExpr(
        "passage", "message_id AS writer_id"
    ).distinct()
    valid_votes = salted_join(
        candidate_votes, source_passages, ["passage", "writer_id"], ["message_id"]
    )
    return merge_votes(candidates, valid_votes.select(*_CANDIDATE_KEY, "support"))


def _asof_join_writers(
    quotes: DataFrame, sources: DataFrame, scratch: Scratch
) -> DataFrame:
    """As-of join ``quotes`` to the latest earlier ``writer`` with the same ``key``, returned as ``original``.

    To handle skewed keys, each task sorts one range partition of a key, and the last writer from the
    preceding partitions is carried forward.
    """
    range_partitioned = quotes.unionByName(
        sources, allowMissingColumns=True
    ).repartitionByRange("key", "sent", "message_id")
    with_partition_id = scratch.store(
        range_partitioned.withColumn("part", F.spark_partition_id())
    )
    last_writers = with_partition_id.groupBy("key", "part").agg(
        F.expr("max(writer) AS writer")
    )
    preceding_writers = last_writers.selectExpr(
        "key",
        "part",
        f"max(writer) {over(['key'], 'part', BEFORE_CURRENT_ROW)} AS carried",
    )
    # Sort a message's quote rows before its source rows to prevent self-matches.
    window = over(
        ["key", "part"], "sent, message_id, writer IS NOT NULL", BEFORE_CURRENT_ROW
    )
    joined = with_partition_id.join(preceding_writers, ["key", "part"]).withColumn(
        "original", F.expr(f"nvl(max(writer) {window}, carried)")
    )
    return joined.filter("writer IS NULL AND original IS NOT NULL")


def _parsed_messages(messages: DataFrame) -> DataFrame:
    """Materialise one row per id with its unquoted ``text``, ``passages``, ``contexts`` and ``nearest`` quote level."""
    valid_messages = messages.filter("message_id IS NOT NULL").select(
        "message_id", "sent", "role", "text", "forum"
    )
    hashed = parse_quotes(valid_messages).selectExpr(
        "message_id",
        "sent",
        "role",
        "own_text AS text",
        "forum",
        f"{evaluate_once(_extract_passages('blocks'))} AS passages",
    )
    min_quote_level = "array_min(filter(passages.level, level -> level > 0))"
    parsed = store(
        hashed.selectExpr(
            "*", f"{min_quote_level} AS nearest", f"{_CONTEXTS_EXPR} AS contexts"
        )
    )
    if parsed.groupBy("message_id").count().filter("count > 1").isEmpty():
        return parsed
    first_row = F.min(F.struct(*parsed.columns[1:])).alias("first")
    return store(
        parsed.groupBy("message_id").agg(first_row).select("message_id", "first.*")
    )


def _extract_passages(blocks: str) -> str:
    """Build a SQL expression for each passage's level and the hash and length of its lowercased alphanumeric text.

    Both sentences and lines are extracted: sentences still match when a quote is rewrapped, and lines
    still match when it is trimmed.
    """
    normalised = (
        r"regexp_replace(replace(lower(body), ' '), r'[^a-z\n.!?\p{L}\p{N}]+', '')"
    )
    normalised_bodies = f"transform({blocks}.body, body -> replace(replace({normalised}, '!', '.'), '?', '.'))"
    sentences = r"split(replace(replace(plain, '\n\n', '.'), '\n'), r'\.')"
    lines = r"split(replace(plain, '.'), '\n')"
    return f"""flatten(zip_with({blocks}.level, {normalised_bodies}, (level, plain) -> transform(
        array_remove(array_union({sentences}, {lines}), ''),
        words -> named_struct('level', level, 'passage', xxhash64(forum, words), 'size', length(words)))))"""


def _resolve_roots(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Add each message's ``conversation_id`` and ``depth`` to ``links`` using pointer jumping.

    Each iteration doubles the distance to the known ancestor, and skips messages already resolved to a root.
    """
    initial_exprs = (
        "nvl(parent_id, message_id) AS ancestor",
        "bigint(parent_id IS NOT NULL) AS depth",
    )
    paths = links.selectExpr("*", *initial_exprs, "parent_id IS NULL AS rooted")
    resolved = paths.filter("rooted")
    while not (unresolved := paths.filter("NOT rooted")).isEmpty():
        ancestors = resolved.union(unresolved).selectExpr(
            "message_id AS ancestor",
            "ancestor AS further",
            "depth AS more",
            "rooted AS reaches_root",
        )
        joined = salted_join(
            unresolved, ancestors.hint("shuffle_hash"), ["ancestor"], ["message_id"]
        )
        jump_exprs = (
            "further AS ancestor",
            "depth + more AS depth",
            "reaches_root AS rooted",
        )
        paths = scratch.store(joined.selectExpr(*links.columns, *jump_exprs))
        resolved = resolved.union(paths.filter("rooted"))
    return resolved.selectExpr(*links.columns, "ancestor AS conversation_id", "depth")
