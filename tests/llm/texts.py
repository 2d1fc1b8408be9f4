"""Synthetic text data and helpers for the LLM tests."""

import random
import string

from tablewright.operators.frames import inline_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "word",
    "12 345 ... !!!",
    "It's   they'll  DON'T\u00a0stop \x1c\x85\u2028 here \n",
    "Größe, ÉTÉ, año; 日本語のテキスト 🙂🙂 \ufeff\x00 end",
    "<|endoftext|> \\ back\\slash",
]


def documents(spark, rows):
    return inline_table(spark, rows, "doc_id bigint, text string")


def generate_random_words(seed, num_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def generate_random_text(seed, num_words):
    return " ".join(generate_random_words(seed, num_words))


def replace_random_words(text, num_replacements, seed):
    rng, words = random.Random(seed), text.split()
    for new_word in generate_random_words(f"change {seed}", num_replacements):
        words[rng.randrange(len(words))] = new_word
    return " ".join(words)


def add_typos(text, num_typos, seed):
    """Apply ``num_typos`` random character deletions, substitutions or insertions, then normalize whitespace."""
    rng = random.Random(f"errors {seed}")
    characters = list(text)
    for position in rng.sample(range(len(text)), num_typos):
        letter = rng.choice(string.ascii_lowercase)
        characters[position] = rng.choice(["", letter, text[position] + letter])
    return " ".join("".join(characters).split())


def brute_force_connected_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component, using pairwise edge checks."""
    component_ids = {}
    for start in sorted(nodes):
        if start in component_ids:
            continue
        component_ids[start], frontier = start, [start]
        while frontier:
            node = frontier.pop()
            neighbors = [
                other
                for other in nodes
                if other not in component_ids and has_edge(node, other)
            ]
            component_ids.update(dict.fromkeys(neighbors, start))
            frontier += neighbors
    return component_ids
