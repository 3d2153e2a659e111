"""Pivot long-format questionnaire answers (one per row) into analysis-ready wide tables with Spark."""

from formwide.conventions import Dialect
from formwide.extracts import Extract, extract_form, extract_history, extract_subset
from formwide.functions.names import NamingRules
from formwide.session import build_session
from formwide.study import Options, Study

__all__ = [
    "Dialect",
    "Extract",
    "NamingRules",
    "Options",
    "Study",
    "build_session",
    "extract_form",
    "extract_history",
    "extract_subset",
]
