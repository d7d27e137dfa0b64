"""Synthetic labelled training data for the PII tagger. All names and numbers are randomly generated.

The examples cover formats and context words in English, German, French and Spanish. Names and surrounding words
are random letters, so the tagger learns word shape and context instead of memorising names. Add labelled
examples from your own corpus to extend coverage.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from touchline.llm.spans import SPANS_TYPE

# Template placeholders: # digit, ? upper-case letter, @ capitalised word, ~ lower-case word, % month, ^ at sign.
_PII_TEMPLATES = {
    "name": ["@ @", "@ @", "@ @", "@", "@ ?. @", "@ @-@"],
    "address": [
        "### @ Street",
        "## @ Road",
        "#### @ Avenue",
        "# @ @ Lane",
        "## @ Drive, @ #####",
        "@ Straße ##, ##### @",
        "@ Weg #",
        "## rue @",
        "## rue de la @, ##### @",
        "Calle @ ##",
    ],
    "birth_date": ["##/##/19##", "##.##.19##", "19##-##-##", "## % 19##", "% #, 20##"],
    "id_number": ["###-##-####", "?########", "??######?", "########?", "#########"],
    "local_phone": [
        "(###) ###-####",
        "###-###-####",
        "0## #### ####",
        "0### #######",
        "0# ## ## ## ##",
    ],
    "mailbox": [
        "~^~.com",
        "~.~^~.org",
        "@.@^~.de",
        "~##^~.net",
        "~.##^~#.~.com",
        "~_~^~-~.fr",
        "~.~#^~.~.es",
        "~ [at] ~ [dot] com",
        "~.~(at)~.org",
    ],
}

_CONTEXT_TEMPLATES = {
    "name": [
        "Mr. {}",
        "Mrs. {}",
        "Ms {}",
        "Dr. {}",
        "Prof. {}",
        "Dear {},",
        "my name is {}",
        "Name: {}",
        "signed by {}",
        "Regards, {}",
        "Herr {}",
        "Frau {}",
        "Monsieur {}",
        "Madame {}",
        "Señor {}",
        "Señora {}",
        "me llamo {}",
    ],
    "address": [
        "{}",
        "{}",
        "lives at {}",
        "Address: {}",
        "send it to {}",
        "Adresse: {}",
    ],
    "birth_date": [
        "born on {}",
        "born {}",
        "date of birth: {}",
        "DOB {}",
        "geboren am {}",
        "née le {}",
        "né le {}",
        "nacido el {}",
    ],
    "id_number": [
        "SSN {}",
        "SSN: {}",
        "social security number {}",
        "passport {}",
        "passport number is {}",
        "Personalausweis {}",
        "passeport {}",
        "DNI {}",
    ],
    "local_phone": [
        "{}",
        "call {}",
        "call me at {}",
        "Tel. {}",
        "Phone: {}",
        "Telefon {}",
        "teléfono {}",
    ],
    "mailbox": ["{}", "{}", "{}", "write to {}", "Email: {}", "<{}>"],
}

# Hard negatives: text that resembles PII but is not.
_HARD_NEGATIVE_TEMPLATES = [
    "@ @",
    "@ @ @",
    "the @ @",
    "by @",
    "is @",
    "@: @",
    "@. @",
    "@, @ @",
    "@ ?. @",
    "??? @ @ @",
    "????? ???!! ??!!",
    "@ | ~ | @",
    "~$$$ @*** ~&&&",
    "@, Version #.#.",
    "version #.",
    "#.##.#",
    "###.##.###.#",
    "##.###.##.###",
    "################",
    "order #########",
    "number ####",
    "on ## % 20##",
    "% #, 19##",
    "20##-##-##",
    "am ##.##.20##",
    "le ##/##/20##",
    "el ## % 20##",
    "in 19##",
    "19##-20##",
    "pages ###-###",
    "(20##)",
    "$#,###.##",
    "## ~",
    "### @",
    "at ##:##",
    "ISBN ###-#-##-######-#",
    "~.##.~#.~",
    '~ = "#?##?#?###??#?"',
    "~.~.com",
    "www.~.org/~",
    "## ^ $#.##",
    "[~] ~",
    "~(~)",
    "? ? ? ? ? ? ? ?",
    "@ @ @ @ @ @",
    "the street",
    "a long road",
    "the name of",
    "was born in",
    "to call",
    "de la @",
    "de de la la la la la ~",
]

_MONTHS = "January February March April May June July August September October November December".split()
_STOP_WORDS = (
    "the of and to a in is it on at by my me der die und am de la le el en que".split()
)


def generate_training_examples(
    spark: SparkSession, num_examples: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate `num_examples` rows of `text` with labelled `spans`; about half contain PII."""
    rng = random.Random(seed)
    rows = [_generate_example(rng) for _ in range(num_examples)]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows), f"text string, spans {SPANS_TYPE}"
    )


def _generate_example(rng: random.Random) -> dict:
    leading_text = _generate_prose(rng, rng.choice([0, 2, 4, 6]))
    text = f"{leading_text} " if leading_text else ""
    spans = []
    if rng.random() < 0.55:
        kind = rng.choice(["name", *_PII_TEMPLATES])
        prefix, suffix = rng.choice(_CONTEXT_TEMPLATES[kind]).split("{}")
        text += prefix[:1].upper() + prefix[1:] if leading_text[-1:] in "." else prefix
        value = _fill_template(rng.choice(_PII_TEMPLATES[kind]), rng)
        spans.append({"kind": kind, "start": len(text), "end": len(text) + len(value)})
        text += value + suffix
    else:
        text += " ".join(
            _fill_template(template, rng)
            for template in rng.sample(_HARD_NEGATIVE_TEMPLATES, 2)
        )
    punctuation = rng.choice(["", "", ",", "."])
    trailing_text = _generate_prose(
        rng, rng.choice([0, 2, 4, 6]), opens_sentence=punctuation == "."
    )
    return {"text": f"{text}{punctuation} {trailing_text}".rstrip(), "spans": spans}


def _generate_prose(
    rng: random.Random, num_words: int, opens_sentence: bool = True
) -> str:
    words = []
    for _ in range(num_words):
        word = (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.35
            else _generate_word(rng, shortest=1)
        )
        punctuation = rng.choices(["", ",", "."], [7, 1, 2])[0]
        words.append((word.capitalize() if opens_sentence else word) + punctuation)
        opens_sentence = punctuation == "."
    return " ".join(words)


def _generate_word(rng: random.Random, shortest: int = 3) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(shortest, 8)))


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "?": lambda: rng.choice(string.ascii_uppercase),
        "@": lambda: _generate_word(rng).capitalize(),
        "~": lambda: _generate_word(rng),
        "%": lambda: rng.choice(_MONTHS),
        "^": lambda: "@",
    }
    return re.sub("[#?@~%^]", lambda match: generators[match[0]](), template)
