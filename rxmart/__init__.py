"""A datamart for a service that issues electronic medical documents, built on PySpark."""

from rxmart.jobs.adjustments import adjust_counts
from rxmart.jobs.corrections import apply_corrections
from rxmart.jobs.landing import land
from rxmart.jobs.refresh import CHANGES_ONLY, refresh
from rxmart.jobs.rollups import roll_up
from rxmart.mart import Mart, PublishedMart
from rxmart.operators.totals import EACH
from rxmart.plans import LiveMart
from rxmart.scope import Scope
from rxmart.session import build_session
from rxmart.sources import JdbcSource, ParquetSource, Source
from rxmart.sources.landed import LandedSource
from rxmart.storage import Store
from rxmart.storage.figures import Gate
from rxmart.storage.scratch import keeping_results
from rxmart.views.serving import serve

__all__ = [
    "CHANGES_ONLY",
    "EACH",
    "Gate",
    "JdbcSource",
    "LandedSource",
    "LiveMart",
    "Mart",
    "ParquetSource",
    "PublishedMart",
    "Scope",
    "Source",
    "Store",
    "adjust_counts",
    "apply_corrections",
    "build_session",
    "keeping_results",
    "land",
    "refresh",
    "roll_up",
    "serve",
]
