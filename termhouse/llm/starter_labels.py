"""Small labelled datasets of URLs and pages, for use until a team has labelled its own crawl.

Both are synthetic. Apart from ``judged_urls``, they are generated deterministically from the word lists and page
templates below.
"""

from __future__ import annotations

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from termhouse.llm import judged_urls
from termhouse.llm.html_features import HINT_WORDS

# Keywords for common blocklist categories: gambling, drug spam, adult content, advertising, scams and piracy.
BLOCKED_WORDS = """
    bets betting casino gamble jackpot lottery poker roulette slots
    cialis pharmacy pills steroids viagra
    adult escort hookup nude porn xxx
    ads adserver affiliate banner clickbait popup track tracker
    linkfarm payday phishing replica scam spam
    crack keygen torrent warez
""".split()
# Blocked words that legitimate sites also use, with a different meaning.
AMBIGUOUS_WORDS = (
    "adult affiliate banner crack pharmacy popup replica torrent track tracker".split()
)
# Words typical of legitimate sites, followed by neutral words that appear in both classes.
ALLOWED_WORDS = """
    academy archive atlas bakery biology books campus city climate college cooking council courses culture docs
    energy family forum gallery garden gazette health history hospital institute journal kitchen language library
    manual maths museum music nature news orchestra physics poetry press radio railway recipes research review school
    science society software sports studio theatre travel tribune university village weather wiki workshop
""".split()
NEUTRAL_WORDS = "best central cheap daily direct free global hub my now online plus pro top web win world zone".split()
# English syllable onsets, vowels and codas, plus suffixes. Pseudowords teach the model that these carry no signal.
_SYLLABLE_PARTS = (
    [
        "",
        "",
        *"b bl br c ch cr d f g h j k l m n p ph pl r s sh sp st t th tr v w wh z".split(),
    ],
    "a a e e e i i o o u ea ou".split(),
    ["", "", "", "", *"ck d l m n nd ng nt r s st t".split()],
)
_WORD_SUFFIXES = ["", "", "", "", *"al ed er es ic ing ly ment s tion".split()]

# Boilerplate templates by hint. Hints in angle brackets are HTML tags, and the others are set through an attribute.
_NAVIGATION_TEMPLATES = (
    "{links}",
    '<a href="/">{short}</a> | <a href="/more">{short}</a>',
    "<h4>{short}</h4>{links}",
    "{short}",
)
_MESSAGE_TEMPLATES = (
    "<p>{long}</p>",
    "{long}",
    "{short}",
    "<p>{short}</p>",
    "<h3>{short}</h3><p>{long}</p>{links}",
)
_HEADER_TEMPLATES = (
    "<h1>{short}</h1>",
    "<h1>{short}</h1><p>{short}</p>{links}",
    "<h2>{short}</h2>{links}",
    "{short}",
)
_BOILERPLATE_TEMPLATES = {
    **dict.fromkeys("menu sharing widget <menu> <nav>".split(), _NAVIGATION_TEMPLATES),
    **dict.fromkeys(
        "advert comments footer notice offer related sidebar hidden".split(),
        _MESSAGE_TEMPLATES,
    ),
    **dict.fromkeys(
        "<aside> <dialog> <footer> <form> <template>".split(), _MESSAGE_TEMPLATES
    ),
    **dict.fromkeys("header <header>".split(), _HEADER_TEMPLATES),
    **dict.fromkeys("<button> <select> <svg>".split(), ("{short}",)),
}
_UNMARKED_BOILERPLATE_TEMPLATES = (
    "<div><div>{links}</div></div>",
    "<div><div><span>{short}</span></div></div>",
    '<div><div><a href="/">{short}</a> | <a href="/more">{short}</a></div></div>',
    "<div><div><h4>{short}</h4>{links}</div></div>",
    "<div><div>{links}<div><small>{short}</small></div></div></div>",
)
# These are distinguishable from the main content only when it has an explicit wrapper.
_DISTRACTOR_TEMPLATES = (
    "<div><p>{long}</p></div>",
    "<div>{long}</div>",
    "<article><h3>{short}</h3><p>{long}</p></article>",
)
_CONTENT_BLOCK_TEMPLATES = (
    *["<p>{long}</p>"] * 6,
    "<p>{short}</p>",
    '<p>{long} <a href="/source">{short}</a> <em>{short}</em></p>',
    "<p><b>{short}</b><br>{long}</p>",
    "<h2>{short}</h2><blockquote>{long}</blockquote>",
    "<ul><li>{short}</li><li>{long}</li></ul>",
    "<div>{long}<br>{short}<br>{long}</div>",
    '<h2 id="{topic}">{short}</h2><p>{long}</p>',
    '<section id="{topic}"><h2>{short}</h2><p>{long}</p></section>',
    '<table><tr class="header"><th>{short}</th></tr><tr><td>{short}</td><td>{long}</td></tr></table>',
)
_CONTENT_WRAPPER_TEMPLATES = (
    "<article>{}</article>",
    "<main><article>{}</article></main>",
    "<main>{}</main>",
    '<div id="post">{}</div>',
)


def _generate_pseudoword(rng: Random) -> str:
    """Generate a pronounceable nonsense word."""
    syllables = (
        "".join(map(rng.choice, _SYLLABLE_PARTS)) for _ in range(rng.randint(1, 3))
    )
    return "".join(syllables) + rng.choice(_WORD_SUFFIXES)


def generate_url(rng: Random, blocked: bool) -> str:
    topic = (
        rng.choice(BLOCKED_WORDS)
        if blocked
        else rng.choice([rng.choice(ALLOWED_WORDS), _generate_pseudoword(rng)])
    )
    topic_in_path = rng.random() < 0.2
    words = [
        _generate_pseudoword(rng) if topic_in_path else topic,
        *rng.sample([*NEUTRAL_WORDS, _generate_pseudoword(rng)], rng.randint(0, 1)),
    ]
    if topic in AMBIGUOUS_WORDS:
        words.append(rng.choice(BLOCKED_WORDS))
    elif topic in ALLOWED_WORDS and rng.random() < 0.25:
        words.append(rng.choice(AMBIGUOUS_WORDS))
    rng.shuffle(words)
    host = rng.choice(["", "www.", "m.", "blog."]) + rng.choice(["-", "-", ""]).join(
        words
    )
    domain = rng.choice(
        ["example.com", "example.net", "example.org", "example", "test"]
    )
    section = rng.choice(["", "en/", "de/", "es/", "fr/", "posts/"]) + (
        f"{topic}/" if topic_in_path else ""
    )
    return f"https://{host}.{domain}/{section}{rng.randrange(10_000)}{rng.choice(['', '/', '.html'])}"


def _wrap_with_hint(rng: Random, hint: str, content: str) -> str:
    """Wrap ``content`` in an HTML element that carries the given boilerplate hint."""
    if hint.startswith("<"):
        return f"{hint}{content}</{hint[1:]}"
    if hint == "hidden":
        return f"<div hidden>{content}</div>"
    attr_value = "-".join(
        rng.sample([rng.choice(HINT_WORDS[hint].split()), _generate_pseudoword(rng)], 2)
    )
    return f'<div {rng.choice(["class", "id"])}="{attr_value}">{content}</div>'


def generate_page(rng: Random) -> tuple[str, str]:
    """Generate a page and its main text. Hints mark boilerplate in and around the article, and also its containers."""

    def generate_words(min_words: int, max_words: int) -> str:
        return " ".join(
            _generate_pseudoword(rng) for _ in range(rng.randint(min_words, max_words))
        )

    def render_template(*templates: str) -> str:
        def fill_placeholder(match: re.Match) -> str:
            if match[1] == "links":
                items = (
                    f'<li><a href="/{n}">{generate_words(1, 3)}</a></li>'
                    for n in range(rng.randint(2, 6))
                )
                return f"<ul>{''.join(items)}</ul>"
            if match[1] == "topic":
                hint = rng.choice(sorted(HINT_WORDS.keys() - {"comments"}))
                return f"{rng.choice(HINT_WORDS[hint].split())}-{_generate_pseudoword(rng)}"
            return (
                generate_words(2, 6) if match[1] == "short" else generate_words(10, 40)
            )

        return re.sub(r"\{(\w+)\}", fill_placeholder, rng.choice(templates))

    def generate_comments() -> str:
        return "".join(
            render_template("<div><b>{short}</b><p>{long} {long}</p></div>")
            for _ in range(rng.randint(1, 15))
        )

    def generate_boilerplate(*excluded_hints: str) -> str:
        if with_probability(0.04):
            return _wrap_with_hint(
                rng,
                rng.choice(["advert", "comments", "comments", "notice", "<aside>"]),
                generate_comments(),
            )
        hint = rng.choice(
            [hint for hint in _BOILERPLATE_TEMPLATES if hint not in excluded_hints]
        )
        return _wrap_with_hint(
            rng, hint, render_template(*_BOILERPLATE_TEMPLATES[hint])
        )

    def with_probability(probability: float) -> bool:
        return rng.random() < probability

    wrapper = rng.choice(_CONTENT_WRAPPER_TEMPLATES) if with_probability(0.7) else None
    blocks = [
        render_template(
            "<h1>{short}</h1>" if with_probability(0.8) else "<h3>{short}</h3>"
        ),
        render_template("<p>{long} {long}</p>"),
    ]
    blocks += [
        render_template(*_CONTENT_BLOCK_TEMPLATES) for _ in range(rng.randint(0, 8))
    ]
    text = " ".join(re.sub("<[^>]*>", " ", "".join(blocks)).split())
    if with_probability(0.1):
        blocks = [_wrap_with_hint(rng, "widget", block) for block in blocks]
    elif wrapper and "<h1>" in blocks[0] and with_probability(0.3):
        for hint in rng.sample(["header", "<header>"], rng.randint(1, 2)):
            blocks[0] = _wrap_with_hint(
                rng, hint, blocks[0] + render_template("", "{short}")
            )
    for _ in range(rng.randint(0, 3) if wrapper else with_probability(0.2)):
        boilerplate = (
            generate_boilerplate("header", "<header>")
            if with_probability(0.8)
            else render_template("{links}")
        )
        blocks.insert(rng.randrange(1, len(blocks)), boilerplate)
    content = (wrapper or "<div><div>{}</div></div>").format("".join(blocks))
    if with_probability(0.4):
        container_hints = (
            [*HINT_WORDS, "<form>"]
            if "<h1>" in blocks[0]
            else ["<form>", "header", "sidebar", "widget"]
        )
        content = _wrap_with_hint(rng, rng.choice(container_hints), content)
    if with_probability(0.1):
        content += f'<section id="user-comments">{generate_comments()}</section>'

    unmarked_templates = _UNMARKED_BOILERPLATE_TEMPLATES + (
        _DISTRACTOR_TEMPLATES if wrapper else ()
    )
    parts = [
        (
            generate_boilerplate()
            if with_probability(0.6)
            else render_template(*unmarked_templates)
        )
        for _ in range(rng.randint(2, 8))
    ]
    parts.insert(rng.randrange(1, len(parts)), content)
    return f"<html><body>{''.join(parts)}</body></html>", text


def generate_labelled_urls(
    spark: SparkSession, num_rows: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate a DataFrame of ``url`` and ``blocked``, with one third of the URLs blocked."""
    rng = Random(seed)
    labels = [i % 3 == 0 for i in range(num_rows)]
    return spark.createDataFrame(
        pa.table(
            {"url": [generate_url(rng, label) for label in labels], "blocked": labels}
        )
    )


def load_hard_urls(spark: SparkSession) -> DataFrame:
    """Load the hard examples in ``judged_urls`` as a DataFrame of ``url`` and ``blocked``."""
    urls = [
        f"https://{url}" for url in judged_urls.ALLOWED_URLS + judged_urls.BLOCKED_URLS
    ]
    labels = [False] * len(judged_urls.ALLOWED_URLS) + [True] * len(
        judged_urls.BLOCKED_URLS
    )
    return spark.createDataFrame(pa.table({"url": urls, "blocked": labels}))


def with_hard_urls(
    labelled_urls: DataFrame, hard_urls: DataFrame, weight: int = 10
) -> DataFrame:
    """Append the small set of hard URLs, oversampled by a factor of ``weight``."""
    return labelled_urls.unionByName(
        hard_urls.selectExpr(f"explode(array_repeat(url, {weight})) AS url", "blocked")
    )


def generate_labelled_pages(
    spark: SparkSession, num_rows: int = 1000, seed: int = 0
) -> DataFrame:
    """Generate a DataFrame of ``html`` pages and their main ``text``."""
    rng = Random(seed)
    pages, texts = zip(*(generate_page(rng) for _ in range(num_rows)))
    return spark.createDataFrame(pa.table({"html": pages, "text": texts}))
