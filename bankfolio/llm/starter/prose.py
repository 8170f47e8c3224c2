"""Random filler text, deliberately meaningless so that models cannot learn from its content."""

import random

# Common English words, and the syllables used to generate all other words.
_COMMON_WORDS = """the of and to in a is that for it as was with be by on not this are or from at which
but have an they you were all we can has there more will one under may work any our see""".split()
_SYLLABLES = """an ar ble ch de ed en er es ge ha he in ing ka la le lo ly ma ment mi nd no on or ou
que ra re ri sch st ta te th ti tion to un ver é ü ño""".split()


class TextGenerator(random.Random):
    """A seeded random number generator with helpers for generating filler text."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self.vocabulary = [
            self.invented_word() for _ in range(2000)
        ] + 30 * _COMMON_WORDS

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def characters(
        self, alphabet: str, min_length: int, max_length: int | None = None
    ) -> str:
        return "".join(
            self.choices(alphabet, k=self.randint(min_length, max_length or min_length))
        )

    def invented_word(self) -> str:
        return "".join(self.choices(_SYLLABLES, k=self.randint(1, 4)))

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.choices(self.vocabulary, k=self.randint(min_words, max_words))
        )

    def sentences(self, limit: int) -> str:
        return " ".join(
            f"{self.words(1, 18).capitalize()}." for _ in range(self.randint(1, limit))
        )
