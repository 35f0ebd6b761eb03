"""Models trained on the cluster. Only a few coefficients are collected to the driver."""
