"""Helpers for tests of the text-writing jobs."""

from __future__ import annotations

import os


def write_input(folder, name: str, lines: list[str]) -> str:
    path = os.path.join(str(folder), name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))
    return path


def read_output(path: str) -> list[str]:
    """Lines of all part files of an output folder, in part order."""
    out = []
    for f in sorted(os.listdir(path)):
        if f.startswith("part-"):
            with open(os.path.join(path, f), encoding="utf-8") as fh:
                out.extend(line.rstrip("\n") for line in fh)
    return out


def read_routed(path: str, route: str = "route") -> dict[str, list[str]]:
    return {
        d.split("=", 1)[1]: read_output(os.path.join(path, d))
        for d in sorted(os.listdir(path))
        if d.startswith(f"{route}=")
    }
