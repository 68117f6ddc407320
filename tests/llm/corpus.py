"""Helpers for building small test corpora. All texts, languages and sources are synthetic."""

from random import Random

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po".split(),
    "bb": "sch ung ver eit ach ber ein tz".split(),
    "cc": "ção nh ue ía os rr ado ez".split(),
}
STOP_WORDS = {
    "aa": "ka no wa ni".split(),
    "bb": "der und ist zu".split(),
    "cc": "de que el y".split(),
}

# Edge cases: null, empty, whitespace-only, no letters, non-Latin scripts, and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "12 34 !?",
    "灯火 🙂 e\u0301 \0 a\u00a0b",
    "x" * 30_000,
    "long text " * 20_000,
]


def prose(seed, words=120, lang="aa", line_words=15):
    """Generate deterministic text in a synthetic language, one sentence per line."""
    rng = Random(seed)

    def generate_word():
        if rng.random() < 0.35:
            return rng.choice(STOP_WORDS[lang])
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))

    lines = (
        " ".join(generate_word() for _ in range(min(line_words, words - offset)))
        for offset in range(0, words, line_words)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    complete_rows = [
        (*row, *("aa", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return spark.createDataFrame(complete_rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's intermediate or output columns, or require quoting."""
    extra_columns = ["working0", "row", "id", "group", "count", "rank", "a.b", *names]
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
