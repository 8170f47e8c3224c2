"""Synthetic credential leaks and hard negatives. All secret values are randomly generated."""

import string
from collections.abc import Sequence

from bankfolio.llm.starter.prose import TextGenerator

_HEX = "0123456789abcdef"
_BASE32 = string.ascii_uppercase + "234567"
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"
# API key prefixes used by well-known services.
_KEY_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "xoxb-",
    "sk-",
    "sk_live_",
    "AIza",
    "hf_",
    "npm_",
)
_SECRET_NAMES = (
    """password passwd pwd secret token api_key apikey client_secret access_token
auth_token DB_PASSWORD SECRET_KEY private_key passphrase credentials""".split()
)
_HARMLESS_NAMES = (
    "commit sha256 md5 checksum digest etag id request_id build version trace".split()
)
_PLACEHOLDERS = """changeme your_api_key_here YOUR_TOKEN_HERE <your-password> ${DB_PASSWORD}
xxxxxxxxxxxxxxxx ************ REPLACE_WITH_SECRET os.environ.get settings.SECRET_KEY
example-token-value placeholder undefined required 0000000000000000 not_a_real_secret""".split()
_ASSIGNMENTS = (
    "{}={}",
    '{} = "{}"',
    "{}: {}",
    '"{}": "{}",',
    "export {}='{}'",
    "?{}={}&",
)
_USAGE_TEMPLATES = (
    "{}",
    "{}",
    "{}",
    "{}.",
    "Files: {}.c",
    "       {}/*",
    "self.{}(",
    "    '{}': 1,",
    '"{}"',
)


def _generate_service_key(gen: TextGenerator) -> str:
    return gen.choice(
        [
            *[gen.choice(_KEY_PREFIXES) + gen.characters(_BASE62, 20, 48)] * 3,
            gen.choice(("AKIA", "ASIA")) + gen.characters(_BASE32, 16),
            ".".join("eyJ" + gen.characters(_BASE62, 17, 40) for _ in range(3)),
            gen.characters(_BASE62, 24, 64),
            gen.characters(_BASE64, 40),
        ]
    )


def _generate_plain_words(gen: TextGenerator, separators: Sequence[str]) -> str:
    """Join lowercase ASCII words and abbreviations into a string as long as a typical API key."""
    text = ""
    min_length = gen.randint(21, 40)
    abbreviation_prob = gen.choice((0, 0.5, 0.8))
    while len(text) < min_length:
        abbreviation = gen.characters(string.ascii_lowercase, 2, 8)
        word = abbreviation if gen.chance(abbreviation_prob) else gen.words(1, 1)
        if word.isascii():
            text += gen.choice(separators) + word if text else word
    return text


def _generate_plain_secret_line(gen: TextGenerator) -> tuple[str, str]:
    """Generate a (line, secret) pair whose secret is single-case and has no digits."""
    letters = gen.characters(string.ascii_lowercase, 20, 48)
    token = gen.choice(
        [letters, letters.upper(), *(_generate_plain_words(gen, sep) for sep in "--_")]
    )
    key = gen.choice(("glpat-", "xoxb-", "sk_live_")) + letters
    header = gen.choice(
        ("Authorization: Bearer {}", '"Authorization": "Bearer {}"', "Bearer {}")
    )
    return gen.choice([*[(header.format(token), token)] * 4, (key, key)])


def _generate_plain_hard_negative(gen: TextGenerator) -> str:
    """Generate a long word, identifier, path, constant or divider, optionally in a code snippet."""
    word, name, path = (
        _generate_plain_words(gen, seps) for seps in ([""], gen.choice("-_"), "///_-")
    )
    constant = _generate_plain_words(gen, "_").upper()
    divider = gen.choice("-_/") * gen.randint(20, 80)
    numbered_path = path.replace("/", f"{gen.randint(0, 99)}/", 1)
    values = (
        word,
        word.title(),
        name,
        path,
        f"/{path}",
        path.title(),
        numbered_path,
        constant,
        divider,
    )
    first, *rest = _generate_plain_words(gen, " ").split()
    camel_case = (
        first + "".join(map(str.title, rest)) + gen.characters(string.digits, 0, 3)
    )
    snippet = gen.choice(_USAGE_TEMPLATES).format(
        gen.choice([*values, *[camel_case] * 3])
    )
    # Add prefixes so the model does not flag a value just for following capitals and punctuation.
    setting = (
        f"{gen.choice(_SECRET_NAMES)}: {gen.choice(_PLACEHOLDERS)} {gen.words(1, 2)} "
    )
    heading = f"{gen.words(1, 2).title()}: {gen.words(1, 1).title()} "
    return gen.choice(("", "", setting, heading, f"{gen.choice(values)}\n")) + snippet


def _generate_secret_line(gen: TextGenerator) -> tuple[str, str]:
    """Generate a positive example as a (line, secret) pair."""
    key = _generate_service_key(gen)
    hex_key = gen.characters(_HEX, 16, 64)
    password = gen.choice(
        [
            gen.characters(_BASE62 + "!#$%*", 8, 24),
            gen.characters(_BASE62, 10, 24),
            gen.words(2, 3).title().replace(" ", "") + f"{gen.randint(100, 99_999)}!",
        ]
    )
    value = gen.choice((key, password, hex_key, hex_key.upper()))
    name = gen.choice((str, str, str.upper))(gen.choice(_SECRET_NAMES))
    pem_body = "\n".join(gen.characters(_BASE64, 64) for _ in range(2))
    return gen.choice(
        [
            *[(gen.choice(_ASSIGNMENTS).format(name, value), value)] * 5,
            *[(key, key)] * 3,
            *[_generate_plain_secret_line(gen)] * 2,
            (f"Authorization: Bearer {key}", key),
            (
                f"postgres://{gen.invented_word()}:{password}@db.example.com/app",
                password,
            ),
            (
                f"-----BEGIN PRIVATE KEY-----\n{pem_body}\n-----END PRIVATE KEY-----",
                pem_body,
            ),
        ]
    )


def _generate_hard_negative(gen: TextGenerator) -> str:
    words = gen.words(4, 8)
    number = gen.characters(string.digits, 1, 4)
    digest = gen.characters(_HEX, gen.choice((16, 32, 40, 64)))
    uuid = "-".join(gen.characters(_HEX, length) for length in (8, 4, 4, 4, 12))
    assignment = gen.choice(_ASSIGNMENTS)
    name = gen.choice(_SECRET_NAMES)
    return gen.choice(
        [
            *[assignment.format(name, gen.choice(_PLACEHOLDERS))] * 2,
            assignment.format(name, words.replace(" ", gen.choice("_. "))),
            assignment.format(gen.choice(_HARMLESS_NAMES), gen.choice((digest, uuid))),
            f"{gen.choice(_HARMLESS_NAMES)} {digest}",
            gen.choice((digest, uuid, gen.characters(string.digits, 16, 24))),
            f"postgres://user:{gen.choice(('password', *_PLACEHOLDERS))}@localhost/app",
            f"https://example.com/{number}/{words.replace(' ', gen.choice('-/_'))}",
            *[_generate_plain_hard_negative(gen)] * 8,
            words.title().replace(" ", "") + number,
            gen.choice((words, words.upper())).replace(" ", gen.choice(("_", "")))
            + number,
            f"{gen.invented_word()}-{number}-linux-x86_64-2021-03-{number}",
            f"data:image/png;base64,{gen.characters(_BASE64, 40, 90)}",
            f'integrity="sha384-{gen.characters(_BASE64, 40)}"',
        ]
    )


def labelled_lines(
    num_examples: int = 8000, seed: int = 0
) -> list[tuple[str, str | None]]:
    """Generate `num_examples` (text, secret) pairs; the secret is None for negative examples."""
    gen = TextGenerator(seed)

    def generate_example() -> tuple[str, str | None]:
        text, secret = (
            _generate_secret_line(gen)
            if gen.chance(0.4)
            else (_generate_hard_negative(gen), None)
        )
        sep = gen.choice("  \n")
        return f"{gen.words(0, 6)}{sep}{text}{sep}{gen.words(0, 3)}".strip(), secret

    return [generate_example() for _ in range(num_examples)]
