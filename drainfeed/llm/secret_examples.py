"""Synthetic credentials and hard negatives, used to train the tagger to detect secrets that the rules miss."""

import re
import string
from random import Random

_LETTERS_AND_DIGITS = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"

# Secret and non-secret setting names, and assignment templates in which `|` is the placeholder for the value.
SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "secret",
    "token",
    "api_key",
    "apikey",
    "access_key",
    "private_key",
    "secret_key",
    "client_secret",
    "auth",
    "credential",
    "credentials",
    "session_key",
    "db_pass",
)
NON_SECRET_NAMES = (
    "name",
    "user",
    "host",
    "port",
    "version",
    "id",
    "path",
    "url",
    "mode",
    "size",
    "date",
    "title",
    "type",
    "encoding",
    "commit",
    "order",
    "model",
    "timeout",
    "license",
    "phone",
)
ASSIGNMENT_TEMPLATES = (
    "{}=|",
    "{} = |",
    '{} = "|"',
    "{}='|'",
    "{}: |",
    '"{}": "|",',
    "{} => '|'",
    "--{} |",
    "the {} is |",
)

# Provider-specific API key prefixes, and templates for HTTP authentication headers.
KEY_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "sk_test_",
    "xoxb-",
    "AIza",
    "hf_",
    "npm_",
)
HEADER_TEMPLATES = (
    "Authorization: Bearer |",
    "Bearer |",
    "Authorization: Basic |",
    "X-Api-Key: |",
)

# Code and markup templates. Placeholders: N is an identifier, W a word, D a number and R a run of one symbol.
CODE_TEMPLATES = (
    "def N(N, N=None):",
    "class N(N):",
    "N = N.N(N, D)",
    "self.N = N",
    "if N is not None and N >= D:",
    "N = N",
    "N = N[D:-D] + 'W'",
    "return N(N) % D == D",
    'N = os.environ["N"]',
    "for N, N in N.items():",
    "N(N=N, N=N)",
    "import N.N",
    "const N = await N({N: N, N: D});",
    "N->N = (N *) N(D);",
    "N: N | None = None",
    "N = D",
    '<W class="N-N" id="N">W</W>',
    "&W; W &#D;",
    "**W** [W](W/N.W) `N`",
    "# R W R",
    "R",
    "R R R",
    "+R+R+",
    "/* R */",
    "SELECT N, N FROM N WHERE N = D;",
    "N = re.compile(r'^[A-Za-z0-9_]+\\s*(\\d{D})$')",
    "${N}",
    "D, D, D, D,",
    "| W | D | D |",
    ">>> N('D')",
    "raise N('W %s: %r' % (N, N))",
    "'N': 'N',",
    "'N', 'N', 'N',",
    "W W N() W N.N, W W.",
)


def _random_string(
    random: Random, alphabet: str, min_length: int, max_length: int | None = None
) -> str:
    return "".join(
        random.choices(alphabet, k=random.randint(min_length, max_length or min_length))
    )


def _word(random: Random) -> str:
    return _random_string(random, string.ascii_lowercase, 2, 10)


def _key(random: Random) -> str:
    """Generate a key or token that is recognizable as a secret from its format alone."""
    body = _random_string(random, _LETTERS_AND_DIGITS, 20, 48)
    return random.choice(
        [
            random.choice(KEY_PREFIXES) + body,
            body + _random_string(random, _LETTERS_AND_DIGITS, 8),
            body
            + _random_string(random, _LETTERS_AND_DIGITS + "+/+/", 8, 24)
            + "=" * random.randrange(3),
            ".".join(
                [
                    "eyJ" + body,
                    "eyJ" + _random_string(random, _LETTERS_AND_DIGITS, 20, 60),
                    body[::-1],
                ]
            ),
        ]
    )


def _random_password(random: Random) -> str:
    """Generate a password that is recognizable as a secret only from its context."""
    number = _random_string(random, string.digits, 2, 4)
    return random.choice(
        [
            _random_string(random, _LETTERS_AND_DIGITS, 8, 18),
            _word(random) + _word(random) + number,
            _word(random).title() + number + random.choice("!#$@_-") + _word(random),
        ]
    )


def _random_non_secret(random: Random) -> str:
    def digits(*lengths: int) -> list[str]:
        return [_random_string(random, string.digits, length) for length in lengths]

    generators = [
        lambda: _word(random),
        lambda: _word(random) + _random_string(random, string.digits, 1, 4),
        lambda: _random_string(random, string.ascii_lowercase, 12, 40),
        lambda: _random_string(random, string.ascii_lowercase, 12, 40).title(),
        lambda: _random_string(random, string.ascii_uppercase, 4, 30),
        lambda: _random_string(random, string.digits, 1, 22),
        lambda: _random_string(random, _HEX, 7, 12),
        lambda: "".join(_word(random).title() for _ in range(random.randint(2, 5))),
        lambda: "_".join(_word(random) for _ in range(random.randint(2, 4))),
        lambda: "-".join(
            _random_string(random, _HEX, length) for length in (8, 4, 4, 4, 12)
        ),
        lambda: "-".join(digits(4, 2, 2)),
        lambda: " ".join(digits(4, 4, 4, 4)),
        lambda: ".".join(
            str(random.randrange(256)) for _ in range(random.randint(2, 4))
        ),
        lambda: "+{} ({}) {}-{}".format(*digits(1, 3, 3, 4)),
        lambda: "{}-{}.{}".format(_word(random).upper(), *digits(1, 1)),
        lambda: "{}.{}@{}{}.example.org".format(
            _word(random), *digits(2), _word(random), *digits(1)
        ),
        lambda: "https://{}.example.com/{}/{}.html".format(
            _word(random), _word(random), *digits(5)
        ),
    ]
    return random.choice(generators)()


def _random_identifier(random: Random) -> str:
    parts = [_word(random) for _ in range(random.choice([1, 1, 2, 2, 3, 4]))]
    if random.random() < 0.2:
        parts[-1] = random.choice(SECRET_NAMES)
    if random.random() < 0.15:
        parts[random.randrange(len(parts))] += random.choice(
            ["1", "2", "8", "32", "64", "256"]
        )
    camel = "".join(part.title() for part in parts[1:])
    snake = "_".join(parts)
    case_variants = [
        parts[0] + camel,
        parts[0].title() + camel,
        parts[0][:4].upper() + camel,
        snake.upper(),
    ]
    return random.choice(
        [*case_variants, snake, snake, snake, f"_{snake}", f"__{snake}__"]
    )


def _code(random: Random) -> str:
    number_formats = ("{:d}", "{:#x}", "0x{:08X}", "{:e}", "1.{:d}")
    generators = {
        "N": lambda: _random_identifier(random),
        "W": lambda: _word(random),
        "D": lambda: random.choice(number_formats).format(
            int(10 ** random.uniform(0, 10))
        ),
        "R": lambda: random.choice("=-*#_~+/.") * random.randint(3, 30),
    }
    return re.sub(
        r"\b[NWDR]\b",
        lambda match: generators[match[0]](),
        random.choice(CODE_TEMPLATES),
    )


def generate_synthetic_line(random: Random) -> tuple[str, str, str]:
    """Generate a line as (prefix, secret, suffix). Over half of the lines are negatives with an empty secret."""
    apply_case = random.choice([str.lower, str.lower, str.upper, str.title])
    secret_name = apply_case(random.choice(SECRET_NAMES))
    non_secret_name = apply_case(random.choice(NON_SECRET_NAMES))
    assignment = random.choice(ASSIGNMENT_TEMPLATES)
    template, make_value = random.choice(
        [
            (assignment.format(secret_name), _random_password),
            (assignment.format(secret_name), random.choice([_random_password, _key])),
            (
                random.choice(
                    [
                        "|",
                        random.choice(HEADER_TEMPLATES),
                        assignment.format(_word(random)),
                    ]
                ),
                _key,
            ),
            (assignment.format(non_secret_name), _random_non_secret),
            (assignment.format(_word(random)), _random_non_secret),
            (f"{secret_name} {random.choice(['', 'is ', 'of the '])}|", _word),
            ("|", _random_non_secret),
            ("|", _random_non_secret),
            *[("|", _code)] * 4,
        ]
    )
    (prefix, suffix), value = template.split("|"), make_value(random)
    return (
        (prefix, value, suffix)
        if make_value in (_random_password, _key)
        else (prefix + value, "", suffix)
    )
