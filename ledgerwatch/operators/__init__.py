"""DataFrame-to-DataFrame operators of the detector and its reports."""
