"""Machine learning and statistical models of channels and games.

Training jobs save the fitted model as ``model`` in the new ``output`` directory, along with a
``quality`` table of metrics evaluated on holdout data.
"""
