"""Linear regression with inference, model selection and diagnostics, for one large table or many groups.

A single pass aggregates each group into column means and cross-products. Any model on those columns can be fitted
from these sufficient statistics. Residual statistics require an additional pass over blocks of rows.
"""
