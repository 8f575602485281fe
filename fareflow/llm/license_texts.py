"""Known licence texts and notices, one file per licence."""

from __future__ import annotations

from importlib.resources import files


def license_texts() -> dict[str, str]:
    """Licence name to text, from the ``licenses`` folder beside this module."""
    folder = files("fareflow.llm") / "licenses"
    return {file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
            for file in sorted(folder.iterdir(), key=lambda file: file.name) if file.name.endswith(".txt")}
