"""Rollbook: Spark pipelines that turn school roster API responses and exports into feeds, reports and audits."""

from rollbook.config import DEFAULT_SITE, Site
from rollbook.session import build_session
from rollbook.sources.tables import Roster

__all__ = ["DEFAULT_SITE", "Roster", "Site", "build_session"]
__version__ = "0.1.0"
