"""Small synthetic corpora and helpers shared by the operator tests."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Synthetic languages: words are generated by concatenating these syllables.
SYLLABLES = {
    "north": "sk ull fj ord björ n vik ing hel m ström da".split(),
    "south": "la ri mo ne ta zi o gli a pe cco vo".split(),
    "east": "ка ро ви ще мь да ну ло жи ты пу бе".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "x",
    "12345 !!!",
    "😀 é́ 中文\x00  ﻿ end",
    "a" * 30_000,
    "again " * 5_000,
]


def words(count, seed, language="north"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(count)
    ]


def generate_text(count, seed, language="north"):
    return " ".join(words(count, seed, language))


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)


def collect_by_id(df):
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def find_connected_components(ids, edges):
    labels = {node: node for node in ids}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
