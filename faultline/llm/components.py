"""Connected components of linked documents."""

from faultline.operators.graph import components

__all__ = ["components"]
