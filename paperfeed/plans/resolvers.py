"""Category services usable with :func:`paperfeed.plans.lookup.resolve_categories`."""

from __future__ import annotations

import re
from collections.abc import Iterable

# Old-style identifiers: archive, optional subject class, slash, seven digits (hep-th/9901001).
OLD_STYLE_ID = re.compile(r"^([a-z-]+)(\.[A-Z]{2})?/\d{7}")


def archive_from_identifier(ids: list[str]) -> Iterable[tuple[str, str]]:
    """Answer the archive named by an old-style identifier; other IDs are left unresolved."""
    for paper in ids:
        m = OLD_STYLE_ID.match(paper or "")
        if m:
            yield paper, m.group(1) + (m.group(2) or "")
