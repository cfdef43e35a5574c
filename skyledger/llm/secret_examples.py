"""Synthetic findings that bootstrap the secret detector on common formats before any real data is labelled.

All values are random; none is a real credential.
"""

import random
import string
import uuid

_ALPHANUMERIC = string.ascii_letters + string.digits
# Publicly documented access token prefixes, and key names that precede credentials or non-secret values.
_TOKEN_PREFIXES = [
    "ghp_",
    "github_pat_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "hf_",
    "npm_",
    "eyJ",
]
_SECRET_NAMES = [
    "pwd",
    "pass",
    "passphrase",
    "auth",
    "credential",
    "private_key",
    "access_key",
    "client_secret",
]
_PLAIN_NAMES = [
    "version",
    "name",
    "date",
    "path",
    "id",
    "color",
    "encoding",
    "host",
    "model",
    "order",
    "ref",
    "Note",
]
_SECRET_FIELDS = [
    *_SECRET_NAMES,
    "password",
    "token",
    "secret",
    "api_key",
    "shared_key",
    "sig",
]
_PLAIN_FIELDS = [
    *_PLAIN_NAMES,
    "server",
    "database",
    "user_id",
    "account_name",
    "format",
    "utm_source",
]
_ASSIGNMENTS = ["=", " = ", ": ", '="', ' = "', '": "', "='"]
_SYLLABLES = [
    consonant + vowel
    for consonant in "bcdfghlmnprstvw"
    for vowel in ["a", "e", "i", "o", "u", "er", "on"]
]


def generate_synthetic_findings(
    count: int = 3000, seed: int = 0
) -> list[tuple[str, str, str, bool]]:
    """Generate `(before, value, after, secret)` rows, half of which are secrets."""
    generator = _FindingGenerator(seed)
    return [generator.finding(secret=bool(i % 2)) for i in range(count)]


class _FindingGenerator(random.Random):
    def finding(self, secret: bool) -> tuple[str, str, str, bool]:
        if self.random() < 0.25:
            return self._among_fields(secret)
        has_name = self.random() < 0.5
        prefix = (
            self.choice(_SECRET_NAMES if secret else _PLAIN_NAMES)
            + self.choice(_ASSIGNMENTS)
            if has_name
            else ""
        )
        if not secret:
            value = self._harmless()
        elif has_name and self.random() < 0.4:
            value = self._characters(_ALPHANUMERIC + "!@#$%", 8, 16)
        else:
            prefix = prefix or self.choice(["", "", "Bearer "])
            value = self._token()
        quote = prefix[-1] if prefix.endswith(("'", '"')) else ""
        before = (
            self._prose()
            + self.choice(" \n")
            + self.choice([prefix, prefix, prefix.upper()])
        )
        suffix = self.choice([" ", "\n", ". ", ", "])
        if not (secret or has_name) and self.random() < 0.2:
            value = f"{self._characters(string.ascii_lowercase, 5, 14)}.{self.randrange(100)}"
            suffix = "@example.com "
        return before, value, quote + suffix + self._prose(), secret

    def _among_fields(self, secret: bool) -> tuple[str, str, str, bool]:
        """Generate a finding in a URL query or connection string. Adjacent credentials do not make it a secret."""
        separator = self.choice("&;")
        is_name = not secret and self.random() < 0.4
        prev_field, next_field = (
            "=".join(self._field(self.random() < 0.7)) for _ in range(2)
        )
        before = self.choice(["", prev_field + separator])
        after = self.choice(["", separator + next_field])
        name, value = self._field(secret or is_name)
        return (
            (before, name, f"={value}{after}", False)
            if is_name
            else (f"{before}{name}=", value, after, secret)
        )

    def _field(self, secret: bool) -> tuple[str, str]:
        name = self.choice(_SECRET_FIELDS if secret else _PLAIN_FIELDS)
        if secret:
            values = [self._token(), self._characters(_ALPHANUMERIC + "!@#$%", 8, 16)]
        else:
            values = [self._harmless(), self._word() + self._word()]
        return self.choice([name, name.title().replace("_", "")]), self.choice(values)

    def _token(self) -> str:
        return self.choice(
            [
                self.choice(_TOKEN_PREFIXES) + self._characters(_ALPHANUMERIC, 20, 48),
                self.choice(_TOKEN_PREFIXES)
                + self._characters(_ALPHANUMERIC + "-_.", 24, 90),
                self._characters(_ALPHANUMERIC + "+/", 28, 64)
                + self.choice(["", "=", "=="]),
                self._characters(_ALPHANUMERIC, 20, 48),
                "ASIA" + self._characters(string.ascii_uppercase + "234567", 16, 16),
            ]
        )

    def _harmless(self) -> str:
        words = [self._word() for _ in range(self.randint(2, 5))]
        number = self.randint(0, 2030)
        return self.choice(
            [
                str(uuid.UUID(int=self.getrandbits(128))),
                f"v{number % 20}.{number % 13}.{number % 7}-{words[0]}",
                f"{number:04}-{number % 12 + 1:02}-{number % 28 + 1:02}T{number % 24:02}",
                words[0]
                + "".join(word.title() for word in words[1:])
                + self.choice(["", str(number % 65)]),
                self.choice("_-.").join([*words, str(number)]),
                "_".join([*words, str(number)]).upper(),
                f"//{words[0]}.example.org/{'/'.join(words[1:])}/{number}.html",
                f"{words[0]}{number % 10}.example.com",
                words[0] + words[1],
            ]
        )

    def _characters(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def _word(self) -> str:
        return "".join(self.choices(_SYLLABLES, k=self.randint(1, 3)))

    def _prose(self) -> str:
        return " ".join(self._word() for _ in range(self.randint(0, 8)))
