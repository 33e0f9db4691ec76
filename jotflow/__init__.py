"""Route hashtagged tasks to Markdown notebooks and maintain the intermediate message log."""

from jotflow.settings import Settings
from jotflow.sources.tables import Tables

__all__ = ["Settings", "Tables"]
