"""The Silver staging models, the Gold marts, and the models built on top of them."""
