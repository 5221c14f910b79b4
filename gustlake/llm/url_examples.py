"""A small synthetic URL training set, generated from two word lists, for users without labels.

Both classes use the same URL templates on reserved domains, so only the words distinguish them.
Some names are random letters so that the model learns not to block a site for being unknown.
"""

from __future__ import annotations

import random
import string

from pyspark.sql import DataFrame, SparkSession

from gustlake.session import create_report_df

# Keywords for site categories that are commonly excluded from a training corpus.
BLOCKED_WORDS = {
    "gambling": "casino poker slots jackpot roulette betting bets lottery gamble bookie",
    "adult": "adult porn xxx escort nude erotic fetish hookup camgirls sexy",
    "drugs": "pills viagra cialis steroids meds noprescription",
    "advertising": "ads adserver track tracker popup banners clicks affiliate",
    "spam": "spam linkfarm backlinks cheap replica giveaway payday getrich",
    "malware": "warez keygen crack torrent phishing malware pirate hacked",
}

# Keywords for benign sites.
ORDINARY_WORDS = """
    academy almanac archive art astronomy atlas authors biology books bridge campus chemistry city
    climate code college community cooking council courses culture daily data design dictionary
    docs economics education energy engineering essays family film forum gallery garden geography
    government guide health herald history home institute journal kitchen language law learn
    letters library literature magazine manual maps math museum music nature network news notes
    observer ocean open papers people philosophy photo physics poetry press project radio recipes
    reports research review river school science society software sport station stories studio
    support teachers tech theatre times travel tutorial university village weather wiki world
""".split()

_SUBDOMAINS = ("", "", "www.", "blog.", "m.", "en.")
_DOMAINS = (".example.com", ".example.org", ".example.net", ".example", ".test")
_SECTIONS = ("", "/en", "/de", "/fr", "/es", "/posts", "/2024/05")
_ENDINGS = ("", "/", ".html")

_URLS_PER_BLOCKED_WORD = 20
_ORDINARY_PER_BLOCKED = 2


def generate_starter_urls(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Generate training rows of `url` and `label`, where 1 means block."""
    rng = random.Random(seed)
    blocked_words = " ".join(BLOCKED_WORDS.values()).split() * _URLS_PER_BLOCKED_WORD
    benign_words = [
        _generate_benign_name(rng)
        for _ in range(len(blocked_words) * _ORDINARY_PER_BLOCKED)
    ]
    rows = [(_generate_url(word, rng), 1) for word in blocked_words]
    rows += [(_generate_url(word, rng), 0) for word in benign_words]
    return create_report_df(spark, rows, "url string, label int")


def _generate_benign_name(rng: random.Random) -> str:
    letters = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 10)))
    return rng.choice([letters, rng.choice(ORDINARY_WORDS)])


def _generate_url(word: str, rng: random.Random) -> str:
    """Generate a URL with `word` in its host or, with 25% probability, in its path."""
    words = [word, _generate_benign_name(rng)][: rng.randint(1, 2)]
    name = rng.choice(["-", "-", ""]).join(rng.sample(words, len(words)))
    benign_name = _generate_benign_name(rng)
    page = rng.choice([benign_name, str(rng.randrange(10_000))])
    site, page = (benign_name, name) if rng.random() < 0.25 else (name, page)
    subdomain, domain, section, suffix = map(
        rng.choice, (_SUBDOMAINS, _DOMAINS, _SECTIONS, _ENDINGS)
    )
    return f"https://{subdomain}{site}{domain}{section}/{page}{suffix}"
