"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its Python UDFs are pickled by value, so
executors need the third-party packages those UDFs import but do not need playlake installed.
"""

from pyspark import cloudpickle

import playlake

cloudpickle.register_pickle_by_value(playlake)
