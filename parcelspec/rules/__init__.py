"""Business rules implemented as DataFrame transformations.

Rules do not handle paths or publish outputs. They are lazy unless documented as eager.
"""
