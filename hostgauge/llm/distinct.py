"""Number the distinct strings a task meets, so that each is worked on once."""

from __future__ import annotations

MOST_BYTES = 64 << 20
# What a short string takes as a key, with its number and its few results.
BYTES_EACH = 200


class Numbers(dict):
    """A dict that gives each new string the next number and remembers it in `new`."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []
        self.characters = 0

    def __missing__(self, text: str) -> int:
        number = self[text] = len(self)
        self.new.append(text)
        self.characters += len(text)
        return number

    def take_new(self) -> list[str]:
        new, self.new = self.new, []
        return new

    def full(self) -> bool:
        """Whether to start afresh: about 64 MB are held, be it many strings or a few long ones.

        A character counts as eight bytes, up to four of its own and one result.
        """
        return len(self) * BYTES_EACH + self.characters * 8 > MOST_BYTES
